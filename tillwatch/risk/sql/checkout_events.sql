SELECT DISTINCT * FROM checkouts WHERE customer_id IS NOT NULL AND event_at IS NOT NULL
