-- uses: source_tests, staging_tests, mart_tests
SELECT layer, table_name, column_name, test_name, failures, passed, rows_tested
FROM (
    SELECT 'source' AS layer, * FROM source_tests
    UNION ALL SELECT 'staging', * FROM staging_tests
    UNION ALL SELECT 'mart', * FROM mart_tests
)
JOIN (
    SELECT 'raw_customers' AS table_name, count(*) AS rows_tested FROM raw_customers
    UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders
    UNION ALL SELECT 'fraud_scores', count(*) FROM fraud_scores
    UNION ALL SELECT 'stg_customer_profiles', count(*) FROM stg_customer_profiles
    UNION ALL SELECT 'stg_orders', count(*) FROM stg_orders
    UNION ALL SELECT 'stg_customer_metrics', count(*) FROM stg_customer_metrics
    UNION ALL SELECT 'customer_segmentation', count(*) FROM customer_segmentation
    UNION ALL SELECT 'fraud_analytics', count(*) FROM fraud_analytics
    UNION ALL SELECT 'high_value_customers', count(*) FROM high_value_customers
) USING (table_name)
