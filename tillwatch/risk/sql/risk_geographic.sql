-- uses: pattern_impossible_travel
SELECT *, (0.3 * international_profile::int + 0.7 * impossible_travel::int)::decimal(3,2) AS geographic_risk
FROM (
    SELECT
        customer_id,
        lower(trim(coalesce(country, ''), ' ')) NOT IN ('united states', 'canada', 'united kingdom')
            AS international_profile,
        customer_id IN (SELECT customer_id FROM pattern_impossible_travel) AS impossible_travel
    FROM raw_customers
    WHERE email LIKE '%@%'
)
