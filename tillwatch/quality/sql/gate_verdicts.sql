-- uses: check_outcomes
SELECT
    is_daily, load_date, customer_rows, order_rows,
    count(*)::int AS total_checks,
    (count(*) FILTER (status = 'PASS'))::int AS checks_passed,
    checks_passed / total_checks AS quality_score,
    ['POOR', 'FAIR', 'GOOD', 'EXCELLENT'][
        1 + (quality_score >= 0.5)::int + (quality_score >= 0.7)::int + (quality_score >= 0.9)::int] AS quality_level,
    sum(if(status = 'CRITICAL', issues_found, 0))::bigint AS critical_issues,
    sum(if(status = 'WARNING' OR check_name = 'no_data_found', issues_found, 0))::bigint AS total_issues,
    critical_issues = 0 AND quality_score >= 0.7 AS should_continue
FROM check_outcomes
GROUP BY is_daily, load_date, customer_rows, order_rows
