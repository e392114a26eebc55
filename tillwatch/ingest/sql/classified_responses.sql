WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::json -> endpoint END AS documents
    FROM api_responses
    WHERE endpoint IN ('users', 'carts')
)
SELECT
    *,
    coalesce(
        http_status = 200
        AND json_type(documents) = 'ARRAY'
        AND list_has_all(['OBJECT'], json_type(documents, '$[*]'))
        AND NOT list_contains(
            json_type(documents, '$[*].id') || json_type(documents, '$[*].age') || json_type(documents, '$[*].userId')
            || json_type(documents, '$[*].products[*].id') || json_type(documents, '$[*].products[*].quantity')
            || json_type(documents, '$[*].products[*].price')
            || json_type(documents, '$[*].products[*].discountPercentage'),
            'VARCHAR'),
        false) AS usable
FROM parsed
