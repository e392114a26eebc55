-- uses: alerting_scores AS fraud_scores, fraud_analytics
SELECT
    (row_number() OVER (ORDER BY investigation_priority, composite_risk_score DESC, customer_id))::int AS place,
    customer_id, full_name, email, risk_level, composite_risk_score, action_required, total_spent
FROM fraud_analytics
WHERE action_required IN ('BLOCK_IMMEDIATELY', 'MANUAL_REVIEW')
QUALIFY place <= 10
