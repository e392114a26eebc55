-- uses: checkout_events
SELECT
    checkout_id, customer_id, event_at, amount,
    count(*) OVER earlier AS prior_count,
    avg(amount) OVER earlier AS prior_mean
FROM checkout_events
WHERE amount > 0
WINDOW earlier AS (
    PARTITION BY customer_id ORDER BY event_at, checkout_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY prior_count >= 3 AND amount * prior_count > 3 * sum(amount) OVER earlier
