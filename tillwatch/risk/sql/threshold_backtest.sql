-- uses: composite_scores
WITH labelled AS (
    SELECT composite_risk_score AS score, bool_or(is_fraud) AS fraudulent
    FROM composite_scores
    JOIN fraud_cases USING (customer_id)
    GROUP BY customer_id, score
)
SELECT
    cutoff,
    count(*) FILTER (score >= cutoff AND fraudulent) AS true_positives,
    count(*) FILTER (score >= cutoff AND NOT fraudulent) AS false_positives,
    count(*) FILTER (score < cutoff AND fraudulent) AS false_negatives,
    count(*) FILTER (score < cutoff AND NOT fraudulent) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM (SELECT (unnest(range(21)) * 0.05)::decimal(3,2) AS cutoff)
LEFT JOIN labelled ON fraudulent IS NOT NULL
GROUP BY cutoff
