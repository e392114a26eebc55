-- uses: sequenced_users AS api_users, sequenced_carts AS api_carts, refreshed_masked_customers AS raw_customers
-- uses: gated_run_status
WITH tables (table_name, stage, row_count, customers) AS (
    SELECT 'raw_customers', 'load', count(*), count(DISTINCT customer_id) FROM raw_customers
    UNION ALL SELECT 'raw_orders', 'load', count(*), count(DISTINCT customer_id) FROM raw_orders
    UNION ALL SELECT 'fraud_scores', 'scoring', count(*), count(DISTINCT customer_id) FROM fraud_scores
    UNION ALL SELECT 'customer_segmentation', 'marts', count(*), count(DISTINCT customer_id) FROM customer_segmentation
    UNION ALL SELECT 'fraud_analytics', 'marts', count(*), count(DISTINCT customer_id) FROM fraud_analytics
    UNION ALL SELECT 'high_value_customers', 'marts', count(*), count(DISTINCT customer_id) FROM high_value_customers
)
SELECT table_name, row_count, customers, if(stage = 'marts', 2, 1) AS written_in_attempt
FROM tables
JOIN gated_run_status USING (stage)
WHERE status = 'success'
