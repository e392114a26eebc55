-- All columns but analyzed_at, which is the time of the run.
-- uses: stg_customer_metrics, fraud_scores
SELECT
    customer_id, full_name, email, customer_segment, total_spent, total_orders,
    composite_risk_score, risk_level, COLUMNS('^[a-z]+_risk$'), action_required,
    priority - coalesce(total_spent > promoted_above, false)::int AS investigation_priority,
    coalesce(
        list_where(
            ['Velocity', 'Geographic', 'Behavioral', 'Amount'],
            [score > 0.7 FOR score IN [velocity_risk, geographic_risk, behavioral_risk, amount_risk]])[1],
        'Multiple Factors') AS primary_risk_factor
FROM stg_customer_metrics
JOIN fraud_scores USING (customer_id)
JOIN (VALUES
    ('critical', 'BLOCK_IMMEDIATELY', 2, 5000),
    ('high', 'MANUAL_REVIEW', 4, 2000),
    ('medium', 'ENHANCED_MONITORING', 5, NULL),
    ('low', 'STANDARD', 5, NULL)
) AS handling (risk_level, action_required, priority, promoted_above) USING (risk_level)
