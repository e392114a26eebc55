-- uses: checkout_events
SELECT
    checkout_id, customer_id,
    row_number() OVER (history ORDER BY event_at, checkout_id) AS sequence_no,
    event_at,
    min(event_at) OVER history AS first_transaction,
    max(event_at) OVER history AS last_transaction
FROM checkout_events
WINDOW history AS (PARTITION BY customer_id)
