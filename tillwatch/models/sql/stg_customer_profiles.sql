WITH trimmed AS (
    SELECT *, list_transform(
        [first_name, last_name, city, state],
        lambda text: list_reduce(
            list_transform(
                regexp_extract_all(trim(text, ' '), '[\pL\pN]+|[^\pL\pN]+'),
                lambda run: upper(run[1]) || lower(run[2:])),
            lambda done, run: done || run, '')) AS titled
    FROM raw_customers
    WHERE email LIKE '%@%'
)
SELECT
    customer_id,
    titled[1] || ' ' || titled[2] AS full_name,
    titled[1] AS first_name,
    titled[2] AS last_name,
    lower(trim(email, ' ')) AS email,
    regexp_replace(phone, '[^+0-9]', '', 'g') AS phone,
    CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND birth_date >= '0001'
        THEN try_cast(birth_date AS date) END AS birth_date,
    age,
    lower(trim(gender, ' ')) AS gender,
    titled[3] AS city,
    titled[4] AS state,
    upper(trim(country, ' ')) AS country,
    trim(postal_code, ' ') AS postal_code,
    trim(full_address, ' ') AS full_address,
    trim(company_name, ' ') AS company_name,
    trim(job_title, ' ') AS job_title,
    trim(department, ' ') AS department,
    trim(university, ' ') AS university,
    lower(trim(card_type, ' ')) AS card_type,
    card_last_4,
    upper(iban_country) AS iban_country,
    created_at,
    updated_at
FROM trimmed
