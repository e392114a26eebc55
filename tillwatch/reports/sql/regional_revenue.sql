SELECT
    region,
    lower(trim(product_category, ' ')) AS product_category,
    date_trunc('month', created_at)::date AS load_month,
    count(*) AS line_count,
    count(DISTINCT cart_id) AS carts,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(line_total), 0)::decimal(20,2) AS revenue
FROM raw_orders
WHERE customer_id IS NOT NULL AND quantity > 0 AND price > 0
GROUP BY 1, 2, 3
