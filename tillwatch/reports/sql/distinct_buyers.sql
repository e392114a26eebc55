-- The exact counts that the sketches estimate.
-- uses: stg_orders
SELECT
    product_category,
    coalesce(load_month, 'all') AS load_period,
    count(*) AS line_count,
    count(DISTINCT customer_id) AS buyers,
    count(DISTINCT cart_id) AS carts
FROM (SELECT *, strftime(created_at, '%Y-%m') AS load_month FROM stg_orders WHERE created_at IS NOT NULL)
GROUP BY product_category, ROLLUP (load_month)
