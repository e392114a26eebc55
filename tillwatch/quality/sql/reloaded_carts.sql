-- uses: cart_loads
SELECT
    cart_id, customer_id, line_count, total_quantity,
    arg_min(stored_total, created_at) AS cart_total,
    count(*) AS loads,
    min(created_at) AS first_loaded_at,
    max(created_at) AS last_loaded_at,
    (sum(stored_total) - cart_total)::decimal(30,2) AS overstated_revenue
FROM cart_loads
WHERE created_at IS NOT NULL
GROUP BY cart_id, customer_id, line_count, total_quantity, content
HAVING count(*) > 1
