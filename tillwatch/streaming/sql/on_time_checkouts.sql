SELECT DISTINCT * FROM checkouts WHERE customer_id IS NOT NULL AND received_at <= event_at + INTERVAL 1 HOUR
