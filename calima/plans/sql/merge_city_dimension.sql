WITH listings AS (
    SELECT * FROM run_cities JOIN fetch_runs USING (run_id)
    WHERE city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY started_at DESC, run_id DESC, pos DESC) = 1
)
SELECT city, l.lat, l.lon, l.note, coalesce(c.network_id, l.network_id) AS network_id,
       CASE
           WHEN c.network_id IS NULL THEN 'inserted'
           WHEN (l.lat, l.lon, l.note) IS DISTINCT FROM (c.lat, c.lon, c.note) THEN 'updated'
           ELSE 'unchanged'
       END AS action
FROM listings l LEFT JOIN cities c USING (city)
UNION ALL
SELECT city, lat, lon, note, network_id, 'unchanged' FROM cities ANTI JOIN listings USING (city)
