-- The loaded history as the input of the models, under the run id 0.
input_rows AS (
    SELECT 0 AS run_id, 'air' AS source, * FROM raw_air
    UNION ALL
    SELECT 0, 'weather', * FROM raw_weather
),
input_cities AS (SELECT 0 AS run_id, * FROM cities),
input_runs AS (SELECT 0 AS run_id, DATE '2024-04-10' AS today)
