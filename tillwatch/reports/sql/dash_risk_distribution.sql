-- uses: fraud_scores
SELECT
    risk_level,
    count(*) AS customers,
    round((sum(composite_risk_score) * 10000)::bigint // count(*) * 0.0001, 3)::decimal(4,3) AS avg_risk_score,
    list_position(['critical', 'high', 'medium', 'low'], risk_level) AS sort_rank
FROM fraud_scores
GROUP BY risk_level
