-- uses: checkout_events
SELECT
    checkout_id, customer_id, event_at,
    count(*) OVER (PARTITION BY customer_id ORDER BY event_at RANGE INTERVAL 24 HOURS PRECEDING) AS checkouts_24h
FROM checkout_events
QUALIFY checkouts_24h >= 5
