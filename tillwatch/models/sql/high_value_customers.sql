-- uses: stg_customer_metrics, fraud_scores
SELECT
    customer_id, full_name, email, country, total_orders, total_spent, avg_order_value, customer_segment,
    risk_level, customer_tier,
    CASE
        WHEN risk_level IN ('high', 'critical') THEN 'High Fraud Risk'
        WHEN total_orders = 1 THEN 'New Customer - Retention Risk'
        WHEN total_orders IN (0, 2) THEN 'Low Engagement'
        ELSE 'Stable'
    END AS retention_status
FROM stg_customer_metrics
JOIN fraud_scores USING (customer_id)
ASOF JOIN (VALUES ('Tier 1 - VIP', 10000), ('Tier 2 - Premium', 5000), ('Tier 3 - Gold', 2000))
    AS tiers (customer_tier, floor) ON total_spent >= floor
