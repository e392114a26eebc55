-- uses: cart_loads
WITH carts AS (
    SELECT cart_id, min(customer_id) AS customer_id, min(due) AS cart_total FROM cart_loads GROUP BY cart_id
),
outcomes AS (
    SELECT checkout_id, outcome FROM payment_outcomes QUALIFY notice_id = max(notice_id) OVER (PARTITION BY checkout_id)
),
attempts AS (
    SELECT DISTINCT checkout_id, cart_id, customer_id AS payer, amount, outcome = 'accepted' AS accepted
    FROM checkouts LEFT JOIN outcomes USING (checkout_id)
    WHERE amount > 0 AND outcome IS DISTINCT FROM 'declined'
)
SELECT
    cart_id, customer_id, cart_total,
    sum(amount) FILTER (accepted) AS charged,
    CASE
        WHEN count(checkout_id) = 0 THEN 'unpaid'
        WHEN charged IS NULL THEN 'unconfirmed'
        WHEN bool_or(accepted AND payer <> customer_id) THEN 'paid_by_other'
        WHEN charged < 0.9 * cart_total THEN 'underpaid'
        WHEN charged - min(amount) FILTER (accepted) >= 0.9 * cart_total THEN 'charged_twice'
    END AS finding
FROM carts
LEFT JOIN attempts USING (cart_id)
WHERE cart_total > 0
GROUP BY cart_id, customer_id, cart_total
HAVING finding IS NOT NULL
