-- uses: checkout_events
SELECT customer_id, first_checkout_at, count(*) AS early_checkouts, sum(amount)::decimal(22,2) AS early_spent
FROM (
    SELECT *, min(event_at) OVER (PARTITION BY customer_id) AS first_checkout_at
    FROM checkout_events
    WHERE amount > 0
)
WHERE event_at < first_checkout_at + INTERVAL 720 HOURS
GROUP BY ALL
HAVING early_checkouts >= 10 AND early_spent >= 2000
