-- uses: fraud_scores
WITH failures AS (
    SELECT 'raw_customers' AS table_name, MAP {
        'customer_id unique':
            (SELECT count(*) FROM (SELECT 1 FROM raw_customers GROUP BY customer_id HAVING count(*) > 1)),
        'customer_id not_null': count(*) - count(customer_id)
    } AS by_test FROM raw_customers
    UNION ALL
    SELECT 'raw_orders', MAP {
        'order_id unique': (SELECT count(*) FROM (SELECT 1 FROM raw_orders GROUP BY order_id HAVING count(*) > 1)),
        'order_id not_null': count(*) - count(order_id),
        'customer_id not_null': count(*) - count(customer_id),
        'quantity not_null': count(*) - count(quantity),
        'price not_null': count(*) - count(price),
        'customer_id relationships':
            (SELECT count(customer_id) FROM raw_orders ANTI JOIN raw_customers USING (customer_id))
    } FROM raw_orders
    UNION ALL
    SELECT 'fraud_scores', MAP {
        'fraud_score_id unique': count(customer_id) - count(DISTINCT customer_id),
        'fraud_score_id not_null': count(*) - count(customer_id),
        'customer_id not_null': count(*) - count(customer_id),
        'composite_risk_score not_null': count(*) - count(composite_risk_score),
        'risk_level not_null': count(*) - count(risk_level),
        'customer_id relationships': (SELECT count(*) FROM fraud_scores ANTI JOIN raw_customers USING (customer_id)),
        'risk_level accepted_values':
            count(DISTINCT risk_level) FILTER (risk_level NOT IN ('low', 'medium', 'high', 'critical'))
    } FROM fraud_scores
)
SELECT
    table_name, split_part(key, ' ', 1) AS column_name, split_part(key, ' ', 2) AS test_name,
    value AS failures, value = 0 AS passed
FROM (SELECT table_name, unnest(map_entries(by_test), recursive := true) FROM failures)
