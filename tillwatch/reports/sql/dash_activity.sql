-- uses: stg_customer_metrics
SELECT coalesce(band, 'Low Activity') AS activity_level, count(*) AS customers
FROM stg_customer_metrics
ASOF LEFT JOIN (VALUES ('Very Active', 75), ('Active', 50), ('Moderate', 25)) AS bands (band, floor)
    ON customer_activity_score >= floor
GROUP BY ALL
