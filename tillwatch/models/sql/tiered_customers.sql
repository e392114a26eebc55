-- uses: stg_customer_metrics
SELECT customers.*, coalesce(tier, 'Standard') AS value_tier
FROM stg_customer_metrics AS customers
ASOF LEFT JOIN (VALUES ('VIP', 10000), ('High Value', 5000), ('Medium Value', 1000)) AS tiers (tier, floor)
    ON total_spent >= floor
