-- uses: customer_segmentation, fraud_analytics, high_value_customers
WITH failures AS (
    SELECT 'customer_segmentation' AS table_name, MAP {
        'customer_id unique': count(DISTINCT customer_id) FILTER (copies > 1),
        'customer_id not_null': count(*) - count(customer_id),
        'full_name not_null': count(*) - count(full_name),
        'email not_null': count(*) - count(email),
        'customer_segment not_null': count(*) - count(customer_segment),
        'customer_segment accepted_values':
            count(DISTINCT customer_segment) FILTER (customer_segment NOT IN ('premium', 'regular', 'new')),
        'value_tier not_null': count(*) - count(value_tier),
        'value_tier accepted_values':
            count(DISTINCT value_tier) FILTER (value_tier NOT IN ('VIP', 'High Value', 'Medium Value', 'Standard')),
        'total_spent not_null': count(*) - count(total_spent),
        'total_spent accepted_range': count(*) FILTER (total_spent < 0),
        'total_spent positive_revenue': count(*) FILTER (total_spent < 0),
        'total_orders not_null': count(*) - count(total_orders),
        'total_orders accepted_range': count(*) FILTER (total_orders < 0),
        'customer_activity_score not_null': count(*) - count(customer_activity_score),
        'customer_activity_score accepted_range': count(*) FILTER (customer_activity_score NOT BETWEEN 0 AND 100)
    } AS by_test FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS copies FROM customer_segmentation)
    UNION ALL
    SELECT 'fraud_analytics', MAP {
        'customer_id unique': count(DISTINCT customer_id) FILTER (copies > 1),
        'customer_id not_null': count(*) - count(customer_id),
        'customer_id relationships':
            (SELECT count(customer_id) FROM fraud_analytics ANTI JOIN customer_segmentation USING (customer_id)),
        'full_name not_null': count(*) - count(full_name),
        'risk_level not_null': count(*) - count(risk_level),
        'risk_level accepted_values':
            count(DISTINCT risk_level) FILTER (risk_level NOT IN ('low', 'medium', 'high', 'critical')),
        'action_required not_null': count(*) - count(action_required),
        'action_required accepted_values': count(DISTINCT action_required)
            FILTER (action_required NOT IN ('BLOCK_IMMEDIATELY', 'MANUAL_REVIEW', 'ENHANCED_MONITORING', 'STANDARD')),
        'composite_risk_score not_null': count(*) - count(composite_risk_score),
        'composite_risk_score accepted_range': count(*) FILTER (composite_risk_score NOT BETWEEN 0 AND 1),
        'investigation_priority not_null': count(*) - count(investigation_priority),
        'investigation_priority accepted_range': count(*) FILTER (investigation_priority NOT BETWEEN 1 AND 5)
    } FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS copies FROM fraud_analytics)
    UNION ALL
    SELECT 'high_value_customers', MAP {
        'customer_id unique': count(DISTINCT customer_id) FILTER (copies > 1),
        'customer_id not_null': count(*) - count(customer_id),
        'full_name not_null': count(*) - count(full_name),
        'customer_tier not_null': count(*) - count(customer_tier),
        'customer_tier accepted_values': count(DISTINCT customer_tier)
            FILTER (customer_tier NOT IN ('Tier 1 - VIP', 'Tier 2 - Premium', 'Tier 3 - Gold')),
        'retention_status not_null': count(*) - count(retention_status),
        'retention_status accepted_values': count(DISTINCT retention_status) FILTER (
            retention_status NOT IN ('High Fraud Risk', 'New Customer - Retention Risk', 'Low Engagement', 'Stable')),
        'total_spent not_null': count(*) - count(total_spent),
        'total_spent accepted_range': count(*) FILTER (total_spent < 1000)
    } FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS copies FROM high_value_customers)
)
SELECT
    table_name, split_part(key, ' ', 1) AS column_name, split_part(key, ' ', 2) AS test_name,
    value AS failures, value = 0 AS passed
FROM (SELECT table_name, unnest(map_entries(by_test), recursive := true) FROM failures)
