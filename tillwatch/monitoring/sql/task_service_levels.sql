SELECT
    task_id,
    logged_at::date AS run_date,
    count(*) AS runs,
    count(*) FILTER (minutes > 15) AS late_runs,
    max(minutes) AS longest_minutes,
    sum(records_processed) FILTER (minutes > 0) / sum(minutes) FILTER (minutes > 0 AND records_processed IS NOT NULL)
        AS records_per_minute
FROM (SELECT DISTINCT *, execution_time_minutes AS minutes FROM task_runs)
GROUP BY ALL
