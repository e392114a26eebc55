-- uses: load_raw_customers
WITH widths (max_length, names) AS (VALUES
    (20, ['gender']),
    (50, ['phone', 'birth_date', 'postal_code', 'card_type']),
    (100, ['first_name', 'last_name', 'city', 'state', 'country', 'department']),
    (255, ['email', 'company_name', 'job_title', 'university'])
)
SELECT customer_id, column_name, length(text)::int AS value_length, max_length
FROM (UNPIVOT load_raw_customers ON COLUMNS(* EXCLUDE (customer_id, age)) INTO NAME column_name VALUE text)
JOIN (SELECT max_length, unnest(names) AS column_name FROM widths) USING (column_name)
WHERE value_length > max_length
