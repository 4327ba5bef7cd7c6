-- uses: history, models
SELECT source, city, ts, variable, count(*) AS copies, count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value
FROM typed_rows
WHERE ts IS NOT NULL
GROUP BY ALL
HAVING copies > 1
