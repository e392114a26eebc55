WITH split AS (
    SELECT
        *,
        split_part(email, '@', 1) AS mailbox,
        regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
        list_transform([first_name, last_name], lambda name: regexp_replace(
            trim(regexp_replace(name, '[\pZ\t-\r\x85]+', ' ', 'g'), ' '), '([^ ])[^ ]+', '\1***', 'g')) AS initials
    FROM api_users
)
SELECT
    doc_seq,
    id,
    sha256(nullif(email, '') || 'default_salt')[:16] AS email_hash,
    CASE WHEN len(string_split(email, '@')) = 2 AND mailbox <> ''
        THEN mailbox[1] || '***' || if(length(mailbox) > 2, mailbox[-1], '') || '@' || split_part(email, '@', 2)
        ELSE email END AS email,
    CASE WHEN phone <> '' THEN '***-***-' || if(length(digits) < 4, '****', digits[-4:]) ELSE phone END AS phone,
    initials[1] AS first_name,
    initials[2] AS last_name
FROM split
