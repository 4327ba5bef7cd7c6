-- uses: responses, runs, models, run_scopes, rules
SELECT run_id, network_id,
       CASE WHEN may_publish THEN 'published' WHEN NOT may_publish THEN 'blocked' ELSE 'rejected' END AS status,
       raw_rows, hourly_rows, daily_rows, episode_days, all_over_days, failed_errors, failed_warnings,
       CASE WHEN may_publish THEN worst END AS worst_city
FROM fetch_runs
LEFT JOIN (
    SELECT *,
           (SELECT count(*) FROM input_rows WHERE run_id = scope) AS raw_rows,
           (SELECT count(*) FROM hourly WHERE run_id = scope) AS hourly_rows,
           (SELECT count(*) FROM daily WHERE run_id = scope) AS daily_rows,
           (SELECT count(*) FROM episodes WHERE run_id = scope) AS episode_days,
           (SELECT count(*) FROM episodes JOIN city_lists USING (run_id)
            WHERE run_id = scope AND cities_over_who = listed) AS all_over_days,
           (SELECT first(city ORDER BY pct_days_pm10_over_who DESC, city) FROM summary WHERE run_id = scope) AS worst
    FROM verdicts
) ON scope = run_id
