-- uses: tiered_customers
SELECT
    customer_segment, value_tier, count(*) AS customers, sum(total_spent)::decimal(30,2) AS total_revenue,
    avg(total_spent) AS avg_revenue_per_customer
FROM tiered_customers
GROUP BY ALL
