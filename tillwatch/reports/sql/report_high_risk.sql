-- uses: alerting_scores, stg_customer_profiles
SELECT customer_id, full_name, composite_risk_score, risk_level
FROM alerting_scores
JOIN stg_customer_profiles USING (customer_id)
WHERE composite_risk_score >= 0.4
