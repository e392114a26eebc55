WITH months AS (
    SELECT
        job_name,
        date_trunc('month', execution_date)::date AS month,
        count(*) AS runs,
        coalesce(sum(cost_usd), 0)::decimal(20,4) AS total,
        sum(cost_usd) FILTER (records_processed > 0) AS measured_cost,
        sum(records_processed) FILTER (records_processed > 0 AND cost_usd IS NOT NULL) AS measured_records
    FROM job_costs
    GROUP BY ALL
)
SELECT
    this.job_name, this.month, this.runs,
    this.total AS cost_usd,
    try_cast(
        round(((this.measured_cost * 10000000)::hugeint // this.measured_records)::bigint * 0.0000001, 6)
        AS decimal(10,6)) AS cost_per_record,
    this.total - previous.total AS cost_change_usd
FROM months AS this
LEFT JOIN months AS previous ON previous.job_name = this.job_name AND previous.month + INTERVAL 1 MONTH = this.month
