-- uses: responses, runs, models, run_scopes, rules
SELECT run_id, network_id, 'rejected' AS status, source,
       CASE
           WHEN loads IS NULL THEN 'absent'
           WHEN expected = 0 THEN 'no_city_list'
           WHEN s.status = 'ok' THEN 'bad_city_list'
           ELSE s.status
       END AS reason,
       NULL AS failing_rows
FROM (SELECT *, unnest(['air', 'weather']) AS source FROM fetch_runs) LEFT JOIN response_status s USING (run_id, source)
WHERE loads IS NOT true OR expected = 0
UNION ALL
SELECT run_id, network_id, 'blocked', NULL, check_name, failing_rows
FROM input_runs JOIN rule_results ON scope = run_id
WHERE severity = 'error' AND NOT passed
UNION ALL
SELECT run_id, network_id, 'blocked', NULL, 'no_past_days', NULL FROM input_runs ANTI JOIN daily USING (run_id)
