-- uses: stg_customer_metrics
SELECT
    customer_id,
    customer_segment = 'new' AND total_spent > 2000 AS new_customer_high_spending,
    product_diversity_score > 0.9 AND total_orders >= 5 AS unusual_product_diversity,
    (0.5 * new_customer_high_spending::int + 0.3 * unusual_product_diversity::int)::decimal(3,2) AS behavioral_risk
FROM stg_customer_metrics
