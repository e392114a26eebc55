-- uses: on_time_checkouts AS checkout_events, pattern_impossible_travel
SELECT * FROM pattern_impossible_travel
