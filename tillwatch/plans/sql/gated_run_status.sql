-- uses: refreshed_customers AS raw_customers, refreshed_orders AS raw_orders
-- uses: quality_gate, source_tests, staging_tests, mart_tests
WITH stages (stage_no, stage, fails, found) AS (
    SELECT 1, 'load', NOT EXISTS (FROM api_users) OR NOT EXISTS (FROM api_carts), 0
    UNION ALL SELECT 2, 'quality_gate', NOT should_continue, critical_issues FROM quality_gate
    UNION ALL SELECT 3, 'staging', false, 0
    UNION ALL SELECT 4, 'staging_tests', count(*) > 0, count(*)
        FROM (FROM source_tests UNION ALL FROM staging_tests) WHERE NOT passed
    UNION ALL SELECT 5, 'scoring', count(*) = 0, 0 FROM stg_customer_metrics
    UNION ALL SELECT 6, 'marts', false, 0
    UNION ALL SELECT 7, 'mart_tests', count(*) > 0, count(*) FROM mart_tests WHERE NOT passed
)
SELECT
    stage_no,
    stage,
    CASE WHEN stage_no > first_failure THEN 'skipped' WHEN fails THEN 'failed' ELSE 'success' END AS status,
    CASE WHEN status <> 'skipped' THEN found END AS problems
FROM (SELECT *, min(stage_no) FILTER (fails) OVER () AS first_failure FROM stages)
