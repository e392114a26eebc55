-- uses: tiered_customers
SELECT value_tier, sum(total_spent)::decimal(30,2) AS total_revenue, count(*) AS customers
FROM tiered_customers
GROUP BY ALL
