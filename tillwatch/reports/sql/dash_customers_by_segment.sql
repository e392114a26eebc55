-- uses: stg_customer_metrics
SELECT customer_segment, count(*) AS customers FROM stg_customer_metrics GROUP BY ALL
