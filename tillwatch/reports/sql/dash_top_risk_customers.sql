-- uses: fraud_analytics, customer_segmentation
SELECT
    (row_number() OVER (ORDER BY composite_risk_score DESC, customer_id))::int AS place,
    customer_id, fraud.full_name, fraud.risk_level, composite_risk_score AS risk_score, action_required,
    segmentation.total_spent
FROM fraud_analytics AS fraud
JOIN customer_segmentation AS segmentation USING (customer_id)
QUALIFY place <= 20
