-- uses: gate_verdicts
SELECT
    * EXCLUDE (is_daily, load_date, customer_rows, order_rows),
    if(quality_score > 0.8, 'HIGH', 'MEDIUM') AS profile_readiness,
    if(critical_issues = 0, 'READY', 'BLOCKED') AS fraud_detection_readiness
FROM gate_verdicts
WHERE NOT is_daily
