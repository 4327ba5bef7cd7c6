-- uses: responses, runs, models, run_scopes, rules, current_runs
SELECT network_id, city, day, run_id, pm10, in_episode FROM current_runs JOIN timeline USING (run_id)
