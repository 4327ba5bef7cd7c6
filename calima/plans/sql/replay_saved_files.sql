-- uses: responses, runs, models
SELECT network_id, city, ts, hourly.* EXCLUDE (city, ts)
FROM hourly
JOIN (
    SELECT network_id, first(run_id ORDER BY started_at DESC, run_id DESC) AS run_id FROM fetch_runs GROUP BY network_id
) USING (run_id)
