-- The runs whose list and two responses load, as the input of the models.
input_runs AS (
    SELECT run_id, network_id, started_at, started_at::DATE AS today
    FROM fetch_runs JOIN response_status USING (run_id)
    WHERE loads AND expected > 0 AND source IN ('air', 'weather')
    GROUP BY ALL
    HAVING count(*) = 2
),
input_rows AS (SELECT * FROM loaded_rows SEMI JOIN input_runs USING (run_id) WHERE source IN ('air', 'weather')),
input_cities AS (SELECT * FROM run_cities SEMI JOIN input_runs USING (run_id))
