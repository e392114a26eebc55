-- uses: stg_customer_metrics
SELECT
    coalesce(stage, '10+ - Loyal') AS lifecycle_stage,
    count(*) AS customers,
    sum(total_spent)::decimal(30,2) AS revenue,
    coalesce(stage_no, 4) AS sort_rank
FROM stg_customer_metrics
LEFT JOIN (VALUES (1, '1 - New', 1, 1), (2, '2-3 - Growing', 2, 3), (3, '4-9 - Active', 4, 9))
    AS stages (stage_no, stage, fewest, most) ON total_orders BETWEEN fewest AND most
GROUP BY ALL
