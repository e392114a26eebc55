-- uses: stg_customer_metrics
SELECT
    customer_id,
    avg_order_value > 1000 AS high_average_order,
    total_spent > 0 AND total_spent % 100 = 0 AS round_number_bias,
    (0.4 * high_average_order::int + 0.2 * round_number_bias::int)::decimal(3,2) AS amount_risk
FROM stg_customer_metrics
