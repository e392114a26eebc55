-- uses: rule_outcomes
SELECT
    upper(flag) AS indicator_type,
    count(*) FILTER (fired) AS customers,
    count(is_fraud) FILTER (fired) AS decided,
    count(*) FILTER (fired AND is_fraud) AS fraudulent,
    fraudulent / nullif(decided, 0) AS precision_rate,
    precision_rate / nullif(avg(is_fraud::int), 0) AS lift
FROM (
    -- The empty row keeps every rule in the result when there are no customers.
    SELECT COLUMNS(lambda name: NOT ends_with(name, '_risk')) FROM rule_outcomes
    UNION ALL BY NAME SELECT NULL AS customer_id
) UNPIVOT INCLUDE NULLS (fired FOR flag IN (COLUMNS(* EXCLUDE (customer_id))))
LEFT JOIN (SELECT customer_id, bool_or(is_fraud) AS is_fraud FROM fraud_cases GROUP BY ALL) USING (customer_id)
GROUP BY flag
