-- uses: stg_orders
SELECT
    customer_id,
    count(DISTINCT cart_id) AS total_orders,
    coalesce(sum(line_total), 0)::decimal(20,2) AS total_spent,
    coalesce(avg(line_total), 0) AS avg_order_value,
    count(DISTINCT product_id) AS total_products,
    sum(quantity)::bigint AS total_quantity,
    count(DISTINCT product_category) AS unique_categories
FROM stg_orders
GROUP BY customer_id
