-- uses: history, models, run_scopes, rules
SELECT position, check_name, severity, passed, failing_rows FROM rule_results
