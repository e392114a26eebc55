-- uses: stg_customer_metrics
SELECT customer_segment, count(*) AS customers, avg(total_spent) AS avg_ltv FROM stg_customer_metrics GROUP BY ALL
