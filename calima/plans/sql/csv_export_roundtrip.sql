-- uses: history
SELECT source, nullif(city, '') AS city, nullif(variable, '') AS variable, count(*) AS row_count,
       count(*) - count(nullif(ts, '')) AS null_ts, count(DISTINCT nullif(ts, '')) AS distinct_ts,
       count(*) - count(value) AS null_values, sum(abs(value)) FILTER (isfinite(value)) AS abs_sum
FROM input_rows
GROUP BY ALL
