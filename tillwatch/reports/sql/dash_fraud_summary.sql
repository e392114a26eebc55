-- uses: fraud_scores
SELECT
    count(*) AS total_analyzed,
    count(*) FILTER (risk_level IN ('high', 'critical')) AS high_risk,
    round(10000 * high_risk // nullif(total_analyzed, 0) * 0.01, 1)::decimal(4,1) AS high_risk_pct,
    round((sum(composite_risk_score) * 10000)::bigint // total_analyzed * 0.0001, 3)::decimal(4,3) AS avg_risk_score
FROM fraud_scores
