-- uses: checkout_events
WITH pairs AS (
    SELECT *, lag(struct_pack(checkout_id, event_at, latitude, longitude))
        OVER (PARTITION BY customer_id ORDER BY event_at, checkout_id) AS previous
    FROM checkout_events
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT
    checkout_id, customer_id, previous.checkout_id AS previous_checkout_id, event_at,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(latitude - previous.latitude) / 2) ^ 2
        + cos(radians(latitude)) * cos(radians(previous.latitude))
            * sin(radians(longitude - previous.longitude) / 2) ^ 2))) AS distance_km,
    (epoch_us(event_at) - epoch_us(previous.event_at)) / 3600e6 AS hours_apart
FROM pairs
WHERE distance_km >= 1000 AND hours_apart <= 6
