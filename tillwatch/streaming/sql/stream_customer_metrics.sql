-- uses: order_aggregates
SELECT
    customer_id, total_orders, total_spent, total_quantity,
    CASE
        WHEN total_spent >= 2000 AND total_orders >= 5 THEN 'premium'
        WHEN total_spent >= 500 AND total_orders >= 2 THEN 'regular'
        ELSE 'new'
    END AS customer_segment
FROM order_aggregates
