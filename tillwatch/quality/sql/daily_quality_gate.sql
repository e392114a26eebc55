-- uses: gate_verdicts
SELECT * EXCLUDE (is_daily) FROM gate_verdicts WHERE is_daily
