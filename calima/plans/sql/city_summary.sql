-- uses: history, models
SELECT * EXCLUDE (run_id) FROM summary
