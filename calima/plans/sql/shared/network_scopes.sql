-- Each network is judged on its listed cities.
scopes AS (SELECT DISTINCT network_id AS scope, today FROM input_cities JOIN input_runs USING (run_id)),
members AS (SELECT network_id AS scope, run_id, city FROM input_cities)
