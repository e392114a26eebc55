-- uses: on_time_checkouts AS checkout_events, pattern_amount_spike
SELECT * FROM pattern_amount_spike
