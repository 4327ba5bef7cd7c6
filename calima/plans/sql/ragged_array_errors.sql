-- uses: responses
SELECT run_id, source, pos, variable, city, len(texts) AS n_values, len(times) AS n_times
FROM response_arrays JOIN response_status USING (run_id, source) JOIN list_items USING (run_id, item)
WHERE got = expected AND n_values IS DISTINCT FROM n_times
