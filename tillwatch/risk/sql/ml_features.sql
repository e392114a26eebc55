-- uses: stg_customer_metrics, composite_scores, velocity_metrics
SELECT customer_id, COLUMNS(* EXCLUDE (customer_id))::double
FROM (
    SELECT
        customer_id, coalesce(age, 0) AS age, profile_completeness, total_spent, total_orders, avg_order_value,
        product_diversity_score, customer_activity_score,
        COLUMNS('^([a-z]+_risk)$') AS 'risk_\1',
        max_daily AS max_daily_transactions,
        avg_daily AS avg_daily_transactions,
        coalesce(country, '') NOT IN ('UNITED STATES', 'CANADA') AS is_international,
        customer_segment = 'premium' AS is_premium_customer,
        0 AS has_risk_indicators
    FROM stg_customer_metrics
    NATURAL JOIN composite_scores
    NATURAL JOIN velocity_metrics
)
