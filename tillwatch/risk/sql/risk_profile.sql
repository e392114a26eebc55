-- uses: stg_customer_metrics
SELECT
    customer_id,
    profile_completeness < 0.5 AS incomplete_profile,
    regexp_matches(email, 'temp|disposable') AS suspicious_email,
    (0.4 * incomplete_profile::int + 0.6 * suspicious_email::int)::decimal(3,2) AS profile_risk
FROM stg_customer_metrics
