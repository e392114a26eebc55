-- uses: stg_orders
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(created_at))::date AS cohort_month
    FROM stg_orders
    GROUP BY customer_id
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, created_at::date)::int AS months_later,
    count(DISTINCT customer_id) AS buyers,
    coalesce(sum(line_total), 0)::decimal(30,2) AS revenue,
    count(DISTINCT customer_id) / min(cohort_size) AS retained_share
FROM stg_orders
JOIN cohorts USING (customer_id)
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month) USING (cohort_month)
WHERE created_at IS NOT NULL
GROUP BY ALL
