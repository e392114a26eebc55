-- uses: stg_orders
SELECT
    order_id, customer_id, line_total, calculated_line_total,
    (line_total - calculated_line_total)::decimal(25,2) AS difference,
    CASE
        WHEN line_total IS NULL THEN 'missing_total'
        WHEN discount_percentage IS NULL THEN 'missing_discount'
        WHEN difference <> 0 THEN 'mismatch'
    END AS finding
FROM stg_orders
WHERE finding IS NOT NULL
