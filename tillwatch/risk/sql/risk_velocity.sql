-- uses: stg_customer_metrics, velocity_metrics, pattern_high_velocity
SELECT *, (0.6 * high_velocity::int + 0.4 * burst_pattern::int)::decimal(3,2) AS velocity_risk
FROM (
    SELECT
        customer_id,
        max_daily >= 5 AS high_velocity,
        total_orders >= 10 AND customer_id IN (SELECT customer_id FROM pattern_high_velocity) AS burst_pattern
    FROM stg_customer_metrics
    JOIN velocity_metrics USING (customer_id)
)
