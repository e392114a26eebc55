-- Every check of the gate, for each load date and, where is_daily is false, for the whole tables.
WITH counts AS (
    SELECT
        grouping(load_date) = 0 AS is_daily,
        load_date,
        count(is_customer) AS customer_rows,
        count(order_id) AS order_rows,
        count(is_customer) FILTER (customer_id IS NULL) AS no_id,
        count(is_customer) FILTER (coalesce(email, '') = '') AS no_email,
        count(is_customer) FILTER (coalesce(country, '') = '') AS no_country,
        count(order_id) FILTER (price <= 0) AS bad_prices,
        count(order_id) FILTER (quantity <= 0) AS bad_quantities,
        count(order_id) FILTER (created_at IS NULL) AS no_date,
        count(order_id) FILTER (price > 10000) AS dear
    FROM (
        SELECT *, created_at::date AS load_date
        FROM (SELECT *, true AS is_customer FROM raw_customers UNION ALL BY NAME SELECT * FROM raw_orders)
    )
    GROUP BY ROLLUP (load_date)
)
SELECT
    is_daily, load_date, customer_rows, order_rows, check_name,
    if(fails, severity, 'PASS') AS status,
    issues_found,
    ((20000 * issues_found + total) // (2 * greatest(total, 1)) * 0.01)::decimal(5,2) AS percentage
FROM counts, LATERAL (VALUES
    ('no_data_found', customer_rows = 0, 1, NULL, true, 'CRITICAL'),
    ('customer_id_integrity', customer_rows > 0, no_id, customer_rows, no_id > 0, 'CRITICAL'),
    ('email_completeness', customer_rows > 0, no_email, customer_rows, 5 * no_email > customer_rows, 'WARNING'),
    ('geographic_completeness', customer_rows > 0, no_country, customer_rows, true, 'INFO'),
    ('transaction_amounts', true, bad_prices, order_rows, bad_prices > 0, 'CRITICAL'),
    ('transaction_quantities', true, bad_quantities, order_rows, bad_quantities > 0, 'CRITICAL'),
    ('transaction_dates', true, no_date, order_rows, no_date > 0, 'WARNING'),
    ('high_amount_anomaly', true, dear, order_rows, 20 * dear > order_rows, 'WARNING')
) AS checks (check_name, applies, issues_found, total, fails, severity)
WHERE applies
