-- uses: customer_segmentation, fraud_analytics, high_value_customers
SELECT
    'fraud_analytics' AS mart,
    row_number() OVER (ORDER BY investigation_priority, composite_risk_score DESC, customer_id) AS place,
    customer_id, full_name, total_spent, risk_level, investigation_priority, composite_risk_score
FROM fraud_analytics
UNION ALL
SELECT
    'customer_segmentation', row_number() OVER (ORDER BY total_spent DESC, customer_id),
    customer_id, full_name, total_spent, risk_level, NULL, NULL
FROM customer_segmentation
UNION ALL
SELECT
    'high_value_customers', row_number() OVER (ORDER BY total_spent DESC, customer_id),
    customer_id, full_name, total_spent, risk_level, NULL, NULL
FROM high_value_customers
