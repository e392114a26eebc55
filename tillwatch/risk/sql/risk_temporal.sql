-- uses: pattern_off_hours
SELECT
    customer_id,
    off_hours_share IS NOT NULL AS off_hours_activity,
    (0.3 * off_hours_activity::int)::decimal(3,2) AS temporal_risk
FROM raw_customers
LEFT JOIN pattern_off_hours USING (customer_id)
WHERE email LIKE '%@%'
