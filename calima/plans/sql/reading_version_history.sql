-- uses: updates
SELECT city, ts, variable, row_number() OVER in_order::INTEGER AS version, value, fetched_at AS valid_from,
       lead(fetched_at) OVER in_order AS valid_to
FROM (
    SELECT * FROM fetches
    QUALIFY lag([value]) OVER (PARTITION BY city, ts, variable ORDER BY fetched_at) IS DISTINCT FROM [value]
)
WINDOW in_order AS (PARTITION BY city, ts, variable ORDER BY fetched_at)
