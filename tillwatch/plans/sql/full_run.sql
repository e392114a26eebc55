-- uses: sequenced_users AS api_users, sequenced_carts AS api_carts, refreshed_masked_customers AS raw_customers
-- uses: gated_run_status
SELECT
    customer_id, full_name, email, country, total_orders, total_spent, customer_segment, value_tier,
    frequency_score, monetary_score, fraud_risk_score, risk_level, action_required, retention_status
FROM customer_segmentation
LEFT JOIN (SELECT customer_id, action_required FROM fraud_analytics) USING (customer_id)
LEFT JOIN (SELECT customer_id, retention_status FROM high_value_customers) USING (customer_id)
WHERE NOT EXISTS (FROM gated_run_status WHERE status = 'failed')
