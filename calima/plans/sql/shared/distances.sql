-- Every two located cities with their distance, by brute force.
places AS (SELECT city, lat, lon FROM cities WHERE abs(lat) <= 90 AND abs(lon) <= 180),
distances AS (
    SELECT a.city, b.city AS other,
           2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS km
    FROM places a JOIN places b ON a.city <> b.city
)
