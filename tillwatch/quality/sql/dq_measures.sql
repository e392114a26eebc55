SELECT *
FROM (
    SELECT
        count(*) AS total_customers,
        count(*) - count(nullif(email, '')) AS missing_email,
        count(*) - count(nullif(phone, '')) AS missing_phone,
        count(*) - count(nullif(country, '')) AS missing_country
    FROM raw_customers
)
POSITIONAL JOIN (
    SELECT
        count(*) AS total_transactions,
        count(*) FILTER (price <= 0) AS invalid_amounts,
        count(*) FILTER (quantity <= 0) AS invalid_quantities,
        count(*) - count(created_at) AS missing_dates,
        count(*) - count(nullif(product_category, '')) AS missing_categories,
        count(*) FILTER (price > 10000) AS unusually_high_amounts,
        avg(price) AS avg_transaction_amount,
        max(price) AS max_transaction_amount
    FROM raw_orders
)
