-- uses: stg_customer_metrics, composite_scores
SELECT customer_id, full_name, total_spent, 'High Fraud Risk' AS retention_status
FROM stg_customer_metrics
JOIN composite_scores USING (customer_id)
WHERE total_spent >= 2000 AND composite_risk_score >= 0.4
