-- uses: fraud_scores
SELECT
    risk_level,
    count(customer_id) AS customers,
    100 * customers / greatest(sum(customers) OVER (), 1) AS percentage,
    (sum(customers) OVER ())::bigint AS total_customers_analyzed,
    coalesce(sum(sum(composite_risk_score)) OVER () / total_customers_analyzed, 0)::double AS average_risk_score,
    (sum(customers) FILTER (risk_level IN ('high', 'critical')) OVER ())::bigint AS high_risk_customers,
    100 * high_risk_customers / greatest(total_customers_analyzed, 1) AS fraud_detection_rate
FROM (VALUES ('low'), ('medium'), ('high'), ('critical')) AS levels (risk_level)
LEFT JOIN fraud_scores USING (risk_level)
GROUP BY risk_level
