-- uses: load_raw_customers
SELECT *, TIMESTAMP '2000-01-01' AS created_at, created_at AS updated_at FROM load_raw_customers
