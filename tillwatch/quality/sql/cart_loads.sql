-- uses: stg_orders
SELECT
    cart_id, customer_id, created_at,
    list_sort(list(concat(product_id, ' ', quantity, ' ', price))) AS content,
    count(*) AS line_count,
    sum(quantity)::bigint AS total_quantity,
    coalesce(sum(line_total), 0)::decimal(20,2) AS stored_total,
    coalesce(sum(coalesce(calculated_line_total, line_total)), 0)::decimal(30,2) AS due
FROM stg_orders
WHERE cart_id IS NOT NULL
GROUP BY cart_id, customer_id, created_at
