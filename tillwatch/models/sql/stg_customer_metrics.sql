-- uses: stg_customer_profiles, stg_orders
SELECT
    customer_id, full_name, email, age, country,
    count(DISTINCT cart_id) AS total_orders,
    coalesce(sum(line_total), 0)::decimal(20,2) AS total_spent,
    coalesce(avg(line_total), 0) AS avg_order_value,
    count(DISTINCT product_id) AS total_products,
    coalesce(sum(quantity), 0)::bigint AS total_quantity,
    count(DISTINCT product_category) AS unique_categories,
    if(total_products = 0, 0, unique_categories / total_products) AS product_diversity_score,
    CASE
        WHEN total_spent >= 2000 AND total_orders >= 5 THEN 'premium'
        WHEN total_spent >= 500 AND total_orders >= 2 THEN 'regular'
        ELSE 'new'
    END AS customer_segment,
    len(list_filter([full_name, email, phone, city, country], lambda field: field <> '')) / 5 AS profile_completeness,
    least(total_orders * 4 + total_spent * 0.01, 100)::decimal(22,4) AS customer_activity_score
FROM stg_customer_profiles
LEFT JOIN stg_orders USING (customer_id)
GROUP BY customer_id, full_name, email, age, country, phone, city
