-- Each run is judged as a whole, with every city that it lists or delivers.
scopes AS (SELECT run_id AS scope, today FROM input_runs),
members AS (SELECT run_id AS scope, run_id, city FROM input_rows UNION SELECT run_id, run_id, city FROM input_cities)
