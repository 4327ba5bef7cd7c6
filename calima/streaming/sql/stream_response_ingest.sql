-- uses: responses
SELECT source, city, variable, count(DISTINCT run_id) AS runs, count(*) AS row_count,
       count(*) - count(value) AS null_values, min(ts::TIMESTAMP) AS first_ts, max(ts::TIMESTAMP) AS last_ts
FROM loaded_rows
GROUP BY ALL
