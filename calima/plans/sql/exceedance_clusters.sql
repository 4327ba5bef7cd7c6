-- uses: history, models, distances
WITH RECURSIVE nodes AS (
    SELECT city, day, row_number() OVER (ORDER BY day, city) AS id
    FROM daily JOIN places USING (city)
    WHERE pm10_over_who
),
links AS (
    SELECT a.id, b.id AS linked
    FROM (SELECT city, other FROM distances WHERE km <= 50 UNION ALL SELECT city, city FROM places) near
    JOIN nodes a ON a.city = near.city
    JOIN nodes b ON b.city = near.other AND abs(a.day - b.day) <= 1
),
reached(origin, id) AS (
    SELECT id, id FROM links GROUP BY id HAVING id = min(linked)
    UNION
    SELECT origin, linked FROM reached JOIN links USING (id)
)
SELECT n.city, n.day, e.day AS event_day, e.city AS event_city, count(*) OVER event AS event_nodes,
       count(DISTINCT n.city) OVER event AS event_cities, max(n.day) OVER event AS event_last_day
FROM nodes n
JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id)
JOIN nodes e ON e.id = origin
WINDOW event AS (PARTITION BY origin)
