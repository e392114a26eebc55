-- All columns but the description, whose wording is free.
-- uses: rule_outcomes
SELECT
    customer_id, indicator_type,
    (row_number() OVER (PARTITION BY customer_id ORDER BY rule_no))::int AS indicator_no,
    severity, confidence::double AS confidence, contributing_factors
FROM (
    UNPIVOT (SELECT COLUMNS(lambda name: NOT ends_with(name, '_risk')) FROM rule_outcomes)
    ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME flag VALUE fired
)
JOIN (VALUES
    (1, 'HIGH_VELOCITY', 'high', 0.8, ['unusual_transaction_frequency']),
    (2, 'BURST_PATTERN', 'medium', 0.7, ['transaction_clustering']),
    (3, 'INTERNATIONAL_PROFILE', 'low', 0.6, ['geographic_location']),
    (4, 'IMPOSSIBLE_TRAVEL', 'high', 0.9, ['geographic_anomaly', 'location_spoofing']),
    (5, 'NEW_CUSTOMER_HIGH_SPENDING', 'medium', 0.7, ['unusual_behavior_pattern']),
    (6, 'UNUSUAL_PRODUCT_DIVERSITY', 'low', 0.6, ['behavioral_anomaly']),
    (7, 'INCOMPLETE_PROFILE', 'medium', 0.8, ['missing_information']),
    (8, 'SUSPICIOUS_EMAIL', 'high', 0.9, ['email_risk']),
    (9, 'HIGH_AVERAGE_ORDER', 'medium', 0.7, ['amount_anomaly']),
    (10, 'ROUND_NUMBER_BIAS', 'low', 0.5, ['amount_pattern']),
    (11, 'OFF_HOURS_ACTIVITY', 'low', 0.6, ['temporal_anomaly'])
) AS rules (rule_no, indicator_type, severity, confidence, contributing_factors) ON indicator_type = upper(flag)
WHERE fired
