-- uses: stg_customer_metrics, alerting_scores, velocity_metrics, transaction_timeline
SELECT
    customer_id, full_name, email, country, customer_segment, total_orders, total_spent,
    first_transaction, last_transaction, max_daily, avg_daily,
    composite_risk_score, risk_level, confidence, indicator_types, recommended_action, investigation_priority
FROM stg_customer_metrics
JOIN alerting_scores USING (customer_id)
JOIN velocity_metrics USING (customer_id)
LEFT JOIN (FROM transaction_timeline WHERE sequence_no = 1) USING (customer_id)
JOIN (VALUES
    ('critical', 'IMMEDIATE_INVESTIGATION_REQUIRED', 'P1_URGENT'),
    ('high', 'PRIORITY_REVIEW', 'P2_HIGH'),
    ('medium', 'ENHANCED_MONITORING', 'P3_MEDIUM'),
    ('low', 'STANDARD_MONITORING', 'P4_LOW')
) AS advice (risk_level, recommended_action, investigation_priority) USING (risk_level)
