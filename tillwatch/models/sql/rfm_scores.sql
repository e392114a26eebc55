-- uses: stg_customer_metrics
SELECT
    customer_id, last_checkout_at, total_orders, total_spent,
    (ntile(5) OVER (ORDER BY last_checkout_at DESC NULLS LAST, customer_id))::int AS recency_score,
    (ntile(5) OVER (ORDER BY total_orders DESC, customer_id))::int AS frequency_score,
    (ntile(5) OVER (ORDER BY total_spent DESC, customer_id))::int AS monetary_score
FROM stg_customer_metrics
LEFT JOIN (SELECT customer_id, max(event_at) AS last_checkout_at FROM checkouts GROUP BY ALL) USING (customer_id)
