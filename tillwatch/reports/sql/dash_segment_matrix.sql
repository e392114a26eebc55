-- uses: tiered_customers
SELECT
    customer_segment, value_tier, count(*) AS customers, sum(total_spent)::decimal(30,2) AS revenue,
    round(((sum(customer_activity_score) * 10000)::hugeint // (100 * count(*)))::bigint * 0.01, 1)::decimal(20,1)
        AS avg_activity
FROM tiered_customers
GROUP BY ALL
