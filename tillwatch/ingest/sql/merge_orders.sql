-- uses: cart_lines
WITH taken AS (
    SELECT id AS cart_id, doc_seq
    FROM (SELECT * FROM api_carts WHERE id IS NOT NULL QUALIFY doc_seq = max(doc_seq) OVER (PARTITION BY id))
    WHERE user_id IN (SELECT customer_id FROM raw_customers UNION SELECT id FROM api_users)
),
merged AS (
    SELECT cart_id, quantity, line_total FROM raw_orders ANTI JOIN taken USING (cart_id)
    UNION ALL
    SELECT
        cart_id,
        coalesce(product.quantity, 1) AS quantity,
        try_cast(round(
            try_cast(coalesce(product.price, 0)::varchar AS decimal(10,2))::decimal(24,2) * quantity
            * (100 - try_cast(coalesce(product.discount_percentage, 0)::varchar AS decimal(5,2))) * 0.01,
            2) AS decimal(10,2)) AS line_total
    FROM cart_lines
    SEMI JOIN taken USING (doc_seq)
    WHERE line_total IS NOT NULL
)
SELECT
    cart_id,
    count(*) AS line_count,
    coalesce(sum(quantity), 0)::bigint AS total_quantity,
    coalesce(sum(line_total), 0)::decimal(20,2) AS cart_total,
    CASE WHEN cart_id IN (SELECT cart_id FROM taken)
        THEN if(cart_id IN (SELECT cart_id FROM raw_orders), 'replaced', 'inserted')
        ELSE 'unchanged' END AS change_type
FROM merged
GROUP BY cart_id
