-- uses: risk_velocity, risk_geographic, risk_behavioral, risk_profile, risk_amount, risk_temporal
SELECT *
FROM risk_velocity
NATURAL JOIN risk_geographic
NATURAL JOIN risk_behavioral
NATURAL JOIN risk_profile
NATURAL JOIN risk_amount
NATURAL JOIN risk_temporal
