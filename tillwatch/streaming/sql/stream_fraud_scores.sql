-- uses: fraud_scores
SELECT * EXCLUDE (confidence, indicator_types) FROM fraud_scores
