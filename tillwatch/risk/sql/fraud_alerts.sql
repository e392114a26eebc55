-- uses: alerting_scores, stg_customer_profiles
SELECT
    customer_id,
    'FRAUD_' || customer_id || '_1751932800' AS alert_id,
    coalesce(full_name, 'Unknown') AS customer_name,
    risk_level,
    composite_risk_score AS risk_score,
    indicator_types[1:3] AS primary_indicators,
    TIMESTAMP '2025-07-08' AS alert_timestamp,
    if(risk_level = 'critical', 'IMMEDIATE_INVESTIGATION_REQUIRED', 'PRIORITY_REVIEW') AS recommended_action,
    if(risk_level = 'critical', 'P1_URGENT', 'P2_HIGH') AS investigation_priority
FROM alerting_scores
JOIN stg_customer_profiles USING (customer_id)
WHERE risk_level IN ('high', 'critical')
