-- uses: landed_documents
SELECT
    response_id,
    doc_index,
    (document ->> 'id')::bigint AS id,
    (document ->> 'userId')::bigint AS user_id,
    list_transform((document -> 'products')::json[], lambda product: {
        id: (product ->> 'id')::bigint,
        title: product ->> 'title',
        category: product ->> 'category',
        quantity: (product ->> 'quantity')::int,
        price: (product ->> 'price')::double,
        discount_percentage: (product ->> 'discountPercentage')::double
    }) AS products
FROM landed_documents
WHERE endpoint = 'carts'
