-- uses: composite_scores
SELECT scores.* EXCLUDE (confidence, indicator_types), risk_level, confidence, indicator_types
FROM composite_scores AS scores
ASOF JOIN (VALUES ('low', 0.0), ('medium', 0.6), ('high', 0.8), ('critical', 0.9)) AS levels (risk_level, cutoff)
    ON composite_risk_score >= cutoff
