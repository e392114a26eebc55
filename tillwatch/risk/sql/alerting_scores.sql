-- uses: composite_scores
SELECT scores.*, risk_level
FROM composite_scores AS scores
ASOF JOIN (VALUES ('low', 0.0), ('medium', 0.3), ('high', 0.4), ('critical', 0.5)) AS levels (risk_level, cutoff)
    ON composite_risk_score >= cutoff
