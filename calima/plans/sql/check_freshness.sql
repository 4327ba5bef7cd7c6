-- uses: history, models
SELECT city, max(day) AS last_day, min(today - day)::INTEGER AS age_days, age_days > 3 AS stale,
       min(age_days) OVER () > 3 AS table_stale
FROM hourly JOIN input_runs USING (run_id)
GROUP BY city
