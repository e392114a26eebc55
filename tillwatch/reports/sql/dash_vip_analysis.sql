-- uses: high_value_customers
SELECT customer_tier, retention_status, count(*) AS customers, sum(total_spent)::decimal(30,2) AS revenue
FROM high_value_customers
GROUP BY ALL
