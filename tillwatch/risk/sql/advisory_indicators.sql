-- uses: pattern_amount_spike, pattern_new_customer_activity
SELECT *, 'medium' AS severity, 0.6::double AS confidence
FROM (
    SELECT
        customer_id, 'AMOUNT_SPIKE' AS indicator_type, count(*) AS checkouts,
        sum(amount)::decimal(22,2) AS amount, min(event_at) AS since
    FROM pattern_amount_spike
    GROUP BY customer_id
    UNION ALL
    SELECT customer_id, 'NEW_CUSTOMER_HIGH_ACTIVITY', early_checkouts, early_spent, first_checkout_at
    FROM pattern_new_customer_activity
)
