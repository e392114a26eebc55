-- uses: tiered_customers, fraud_scores, rfm_scores
SELECT
    customer_id, full_name, email, age, country, total_orders, total_spent, avg_order_value,
    product_diversity_score, customer_segment, customer_activity_score, profile_completeness,
    risk_level, composite_risk_score AS fraud_risk_score, value_tier, frequency_score, monetary_score,
    (total_spent > 5000)::int AS is_high_value,
    (total_orders >= 10)::int AS is_frequent_buyer,
    (risk_level IN ('high', 'critical'))::int AS is_high_risk
FROM tiered_customers
NATURAL JOIN fraud_scores
NATURAL JOIN rfm_scores
