-- uses: stg_customer_metrics
SELECT
    (row_number() OVER (ORDER BY total_spent DESC, customer_id))::int AS place,
    customer_id, full_name, customer_segment, total_spent, total_orders
FROM stg_customer_metrics
QUALIFY place <= 10
