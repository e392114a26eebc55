-- uses: stg_customer_profiles, stg_orders, stg_customer_metrics
WITH failures AS (
    SELECT 'stg_customer_profiles' AS table_name, MAP {
        'customer_id unique': count(DISTINCT customer_id) FILTER (copies > 1),
        'customer_id not_null': count(*) - count(customer_id),
        'full_name not_null': count(*) - count(full_name),
        'email not_null': count(*) - count(email)
    } AS by_test FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS copies FROM stg_customer_profiles)
    UNION ALL
    SELECT 'stg_orders', MAP {
        'order_id unique': count(DISTINCT order_id) FILTER (copies > 1),
        'order_id not_null': count(*) - count(order_id),
        'customer_id not_null': count(*) - count(customer_id),
        'line_total not_null': count(*) - count(line_total)
    } FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM stg_orders)
    UNION ALL
    SELECT 'stg_customer_metrics', MAP {
        'customer_id unique': count(DISTINCT customer_id) FILTER (copies > 1),
        'customer_id relationships':
            (SELECT count(customer_id) FROM stg_customer_metrics ANTI JOIN stg_customer_profiles USING (customer_id)),
        'customer_id not_null': count(*) - count(customer_id),
        'full_name not_null': count(*) - count(full_name),
        'email not_null': count(*) - count(email),
        'total_orders not_null': count(*) - count(total_orders),
        'total_spent not_null': count(*) - count(total_spent),
        'avg_order_value not_null': count(*) - count(avg_order_value),
        'age accepted_range': count(*) FILTER (age NOT BETWEEN 18 AND 120),
        'total_orders accepted_range': count(*) FILTER (total_orders NOT BETWEEN 0 AND 10000),
        'total_spent accepted_range': count(*) FILTER (total_spent NOT BETWEEN 0 AND 1000000),
        'avg_order_value accepted_range': count(*) FILTER (avg_order_value NOT BETWEEN 0 AND 100000)
    } FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS copies FROM stg_customer_metrics)
)
SELECT
    table_name, split_part(key, ' ', 1) AS column_name, split_part(key, ' ', 2) AS test_name,
    value AS failures, value = 0 AS passed
FROM (SELECT table_name, unnest(map_entries(by_test), recursive := true) FROM failures)
