-- uses: on_time_checkouts
SELECT customer_id, window_start, window_start + INTERVAL 24 HOURS AS window_end, count(*) AS checkout_count
FROM (
    SELECT customer_id, date_trunc('hour', event_at) - to_hours(unnest(range(24))) AS window_start
    FROM on_time_checkouts
)
GROUP BY customer_id, window_start
HAVING checkout_count >= 5
