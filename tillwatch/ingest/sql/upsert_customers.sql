-- uses: load_raw_customers
WITH changed AS (
    SELECT * FROM load_raw_customers
    EXCEPT
    SELECT * EXCLUDE (created_at, updated_at) FROM raw_customers
)
SELECT
    changed.*,
    if(earlier.customer_id IS NULL, TIMESTAMP '2025-07-08', earlier.created_at) AS created_at,
    TIMESTAMP '2025-07-08' AS updated_at,
    if(earlier.customer_id IS NULL, 'inserted', 'updated') AS change_type
FROM changed
LEFT JOIN raw_customers AS earlier ON earlier.customer_id = changed.customer_id
UNION ALL
SELECT *, 'unchanged' FROM raw_customers WHERE customer_id NOT IN (SELECT customer_id FROM changed)
