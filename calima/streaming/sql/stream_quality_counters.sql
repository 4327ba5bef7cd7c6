-- uses: updates
SELECT fetched_at::DATE AS fetch_day, variable, count(*) AS row_count, count(*) - count(ts) AS unreadable_ts,
       count(*) - count(value) AS missing_values,
       count(*) FILTER (value < min_valid OR value > max_valid) AS out_of_range,
       count(*) FILTER (fetched_at::DATE - ts::DATE > 3) AS late_rows
FROM typed_updates LEFT JOIN variable_catalog USING (variable)
GROUP BY ALL
