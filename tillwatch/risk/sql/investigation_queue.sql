-- uses: alerting_scores AS fraud_scores, fraud_analytics
SELECT
    row_number() OVER queue AS place,
    customer_id, composite_risk_score, risk_level, action_required, investigation_priority, primary_risk_factor,
    total_spent,
    (sum(total_spent) OVER queue)::decimal(30,2) AS cumulative_spent
FROM fraud_analytics
WHERE risk_level <> 'low'
WINDOW queue AS (ORDER BY investigation_priority, composite_risk_score DESC, customer_id)
