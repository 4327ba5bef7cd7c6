-- uses: responses, runs, models, run_scopes, rules, current_runs
SELECT network_id, city, summary.* EXCLUDE (city) FROM current_runs JOIN summary USING (run_id)
