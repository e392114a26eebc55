WITH rated AS (
    SELECT DISTINCT
        *,
        execution_time_minutes AS minutes,
        if(minutes <= 0, 0 * records_processed, records_processed / minutes) AS rate,
        if(rate > 400, 2, rate / 200) AS rate_score,
        if(minutes < 1, 15, 15 / minutes) AS time_score
    FROM task_runs
)
SELECT
    log_id,
    task_id,
    -- By way of the shortest decimal text, so that a half goes up as it does in Spark.
    minutes::varchar::decimal(38,2)::double AS execution_time_minutes,
    records_processed,
    rate::varchar::decimal(38,2)::double AS processing_rate_per_minute,
    rate_score::varchar::decimal(38,2)::double AS rate_efficiency_score,
    time_score::varchar::decimal(38,2)::double AS time_efficiency_score,
    ((rate_score + time_score) / 2)::varchar::decimal(38,2)::double AS overall_efficiency_score,
    minutes <= 15 AS sla_compliance
FROM rated
