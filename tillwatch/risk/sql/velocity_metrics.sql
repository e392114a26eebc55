-- uses: checkout_events
SELECT
    customer_id,
    count(that_day) AS active_days,
    coalesce(max(that_day), 0) AS max_daily,
    coalesce(avg(that_day), 0) AS avg_daily
FROM raw_customers
LEFT JOIN (SELECT customer_id, count(*) AS that_day FROM checkout_events GROUP BY customer_id, event_at::date)
    USING (customer_id)
GROUP BY customer_id
