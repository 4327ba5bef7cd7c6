-- uses: history, models, distances
WITH reach AS (
    SELECT city, lat_index::INTEGER AS lat_index, lon_index::INTEGER AS lon_index,
           2 * 6371 * asin(sqrt(least(1, sin(radians(lat_index / 4 - lat) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(lat_index / 4)) * sin(radians(lon_index / 4 - lon) / 2) ^ 2))) AS km
    FROM (
        SELECT *, unnest(range(-720, 720)) AS lon_index
        FROM places JOIN range(-360, 361) latitudes(lat_index) ON abs(lat_index / 4 - lat) < 1
    )
)
SELECT day, lat_index, lon_index, count(*) AS city_count, weighted_avg(pm10, 1 / greatest(km, 1) ^ 2) AS pm10
FROM daily JOIN reach USING (city)
WHERE km <= 50 AND pm10 IS NOT NULL
GROUP BY ALL
