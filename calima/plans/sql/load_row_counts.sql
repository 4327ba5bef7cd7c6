-- uses: responses
SELECT run_id, source,
       CASE WHEN loads THEN 'loaded' WHEN NOT loads THEN 'refused' ELSE 'absent' END AS outcome,
       CASE WHEN loads THEN count(variable) END AS row_count,
       CASE WHEN loads THEN count(variable) - count(value) END AS null_values,
       CASE WHEN loads THEN count(DISTINCT variable) END AS variables
FROM (SELECT run_id, unnest(['air', 'weather']) AS source FROM fetch_runs)
LEFT JOIN response_status USING (run_id, source)
LEFT JOIN loaded_rows USING (run_id, source)
GROUP BY run_id, source, loads
