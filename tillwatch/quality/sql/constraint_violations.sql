-- uses: stg_customer_profiles, stg_orders, stg_customer_metrics
WITH tested AS (
    SELECT 'raw_orders' AS table_name, order_id AS row_id, MAP {
        'customer_id not_null': customer_id IS NULL,
        'quantity not_null': quantity IS NULL,
        'price not_null': price IS NULL,
        'customer_id relationships':
            customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM raw_customers)
    } AS fails FROM raw_orders
    UNION ALL
    SELECT 'stg_customer_profiles', customer_id, MAP {'full_name not_null': full_name IS NULL}
    FROM stg_customer_profiles
    UNION ALL
    SELECT 'stg_orders', order_id, MAP {'line_total not_null': line_total IS NULL} FROM stg_orders
    UNION ALL
    SELECT 'stg_customer_metrics', customer_id, MAP {
        'full_name not_null': full_name IS NULL,
        'age accepted_range': age NOT BETWEEN 18 AND 120,
        'total_orders accepted_range': total_orders NOT BETWEEN 0 AND 10000,
        'total_spent accepted_range': total_spent NOT BETWEEN 0 AND 1000000,
        'avg_order_value accepted_range': avg_order_value NOT BETWEEN 0 AND 100000
    } FROM stg_customer_metrics
)
SELECT table_name, split_part(key, ' ', 1) AS column_name, split_part(key, ' ', 2) AS test_name, row_id
FROM (SELECT table_name, row_id, unnest(map_entries(fails), recursive := true) FROM tested)
WHERE value
