-- uses: rule_outcomes, fraud_indicators
SELECT
    customer_id,
    COLUMNS('^[a-z]+_risk$'),
    (0.25 * velocity_risk + 0.20 * geographic_risk + 0.20 * behavioral_risk
        + 0.15 * profile_risk + 0.10 * amount_risk + 0.10 * temporal_risk)::decimal(3,2) AS composite_risk_score,
    least(0.95, 0.5 + 0.45 * composite_risk_score)::double AS confidence,
    coalesce(fired, []) AS indicator_types
FROM rule_outcomes
LEFT JOIN (SELECT customer_id, list(indicator_type ORDER BY indicator_no) AS fired FROM fraud_indicators GROUP BY ALL)
    USING (customer_id)
