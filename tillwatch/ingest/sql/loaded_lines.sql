-- The lines of a full load, without their order_id, which may be any unique number.
-- uses: cart_lines, region_mapping
WITH typed AS (
    SELECT
        * EXCLUDE (product),
        product.id AS product_id,
        coalesce(product.title, '') AS product_name,
        coalesce(product.category, '') AS product_category,
        coalesce(product.quantity, 1) AS quantity,
        try_cast(coalesce(product.price, 0)::varchar AS decimal(10,2)) AS price,
        try_cast(coalesce(product.discount_percentage, 0)::varchar AS decimal(5,2)) AS discount_percentage
    FROM cart_lines
)
SELECT
    typed.*,
    try_cast(round(price::decimal(24,2) * quantity * (100 - discount_percentage) * 0.01, 2) AS decimal(10,2))
        AS line_total,
    region
FROM typed
JOIN (SELECT id AS customer_id, arg_max(region, doc_seq) AS region FROM region_mapping GROUP BY id) USING (customer_id)
WHERE line_total IS NOT NULL
