SELECT
    * EXCLUDE (created_at),
    try_cast(
        round(((cost_usd::decimal(30,4) * 10000000)::hugeint // nullif(records_processed, 0))::bigint * 0.0000001, 6)
        AS decimal(10,6)) AS cost_per_record
FROM job_costs
