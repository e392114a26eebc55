-- uses: composite_scores
SELECT
    unnest(['Velocity', 'Geographic', 'Behavioral', 'Profile', 'Amount', 'Temporal']) AS risk_factor,
    unnest([velocity_risk, geographic_risk, behavioral_risk, profile_risk, amount_risk, temporal_risk]) AS average_score
FROM (
    SELECT round((sum(COLUMNS('^[a-z]+_risk$')) * 10000)::bigint // count(*) * 0.0001, 3)::decimal(4,3)
    FROM composite_scores
)
