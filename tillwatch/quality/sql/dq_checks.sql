-- uses: check_outcomes
SELECT check_name, status, issues_found, percentage FROM check_outcomes WHERE NOT is_daily
