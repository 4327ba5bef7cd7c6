-- uses: history, models, network_scopes, rules
SELECT scope AS network_id, check_name, severity, passed, failing_rows, may_publish
FROM rule_results JOIN verdicts USING (scope)
