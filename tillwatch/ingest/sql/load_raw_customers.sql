SELECT
    id AS customer_id,
    coalesce(first_name, '') AS first_name,
    coalesce(last_name, '') AS last_name,
    coalesce(email, '') AS email,
    coalesce(phone, '') AS phone,
    coalesce(birth_date, '') AS birth_date,
    coalesce(age, 0) AS age,
    coalesce(gender, '') AS gender,
    coalesce(address.city, '') AS city,
    coalesce(address.state, '') AS state,
    coalesce(address.country, '') AS country,
    coalesce(address.postal_code, '') AS postal_code,
    coalesce(address.address, '') AS full_address,
    coalesce(company.name, '') AS company_name,
    coalesce(company.title, '') AS job_title,
    coalesce(company.department, '') AS department,
    coalesce(university, '') AS university,
    coalesce(bank.card_type, '') AS card_type,
    coalesce(right(bank.card_number, 4), '') AS card_last_4,
    coalesce(left(bank.iban, 2), '') AS iban_country
FROM api_users
WHERE id IS NOT NULL
QUALIFY doc_seq = max(doc_seq) OVER (PARTITION BY id)
