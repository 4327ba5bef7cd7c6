-- Each network's last run that cleared the gate.
current_runs AS (
    SELECT network_id, first(run_id ORDER BY started_at DESC, run_id DESC) AS run_id
    FROM input_runs JOIN verdicts ON scope = run_id
    WHERE may_publish
    GROUP BY network_id
)
