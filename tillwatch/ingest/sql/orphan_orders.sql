-- uses: cart_lines
SELECT
    * EXCLUDE (product),
    product.id AS product_id,
    if(customer_id IS NULL, 'missing_customer', 'unknown_customer') AS reason
FROM cart_lines
WHERE NOT EXISTS (SELECT 1 FROM api_users WHERE api_users.id = customer_id)
