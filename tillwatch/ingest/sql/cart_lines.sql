SELECT
    doc_seq,
    unnest(range(len(products)))::int AS line_no,
    id AS cart_id,
    user_id AS customer_id,
    unnest(products) AS product
FROM api_carts
