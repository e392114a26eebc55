SELECT
    order_id, cart_id, customer_id, product_id,
    trim(product_name, ' ') AS product_name,
    lower(trim(product_category, ' ')) AS product_category,
    quantity, price, discount_percentage, line_total,
    round(price::decimal(24,2) * quantity * (100 - discount_percentage) * 0.01, 2)::decimal(24,2)
        AS calculated_line_total,
    created_at
FROM raw_orders
WHERE customer_id IS NOT NULL AND quantity > 0 AND price > 0
