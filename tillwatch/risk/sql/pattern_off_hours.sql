-- uses: checkout_events
SELECT
    customer_id,
    count(*) AS total_checkouts,
    count(*) FILTER (event_at::time < '06:00:00' OR event_at::time >= '22:00:00') AS off_hours_checkouts,
    off_hours_checkouts / total_checkouts AS off_hours_share
FROM checkout_events
GROUP BY customer_id
HAVING off_hours_share >= 0.5
