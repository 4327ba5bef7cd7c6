SELECT run_id, count(pos) AS listed, count(pos) - count(city) AS null_names,
       count(DISTINCT city) FILTER (copies > 1) AS repeated_names,
       listed > 0 AND null_names + repeated_names = 0 AS accepted,
       CASE WHEN accepted THEN listed ELSE 0 END AS stored_rows
FROM fetch_runs LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY run_id, city) AS copies FROM run_cities) USING (run_id)
GROUP BY run_id
