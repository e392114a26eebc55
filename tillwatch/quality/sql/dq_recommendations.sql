-- All columns but the message, whose wording is free.
-- uses: check_outcomes, daily_quality_gate
WITH advice AS (
    SELECT load_date, 1 AS turn, 'CAPTURE_EMAILS' AS recommendation, percentage
    FROM check_outcomes WHERE is_daily AND status = 'WARNING' AND check_name = 'email_completeness'
    UNION ALL
    SELECT load_date, 2, 'REVIEW_HIGH_AMOUNTS', percentage
    FROM check_outcomes WHERE is_daily AND status = 'WARNING' AND check_name = 'high_amount_anomaly'
    UNION ALL
    SELECT load_date, 3, if(quality_level = 'EXCELLENT', 'PROCEED', 'MONITOR_TRENDS'), NULL FROM daily_quality_gate
)
SELECT
    advice.load_date,
    recommendation,
    (row_number() OVER (PARTITION BY advice.load_date ORDER BY turn))::int AS recommendation_no,
    percentage
FROM advice
JOIN daily_quality_gate AS days ON days.load_date IS NOT DISTINCT FROM advice.load_date
WHERE should_continue
