-- uses: history, models
SELECT city, ts, max(value) FILTER (source = 'air' AND variable = 'pm10') AS pm10,
       max(value) FILTER (source = 'weather' AND variable = 'wind_speed_10m') AS wind_kmh,
       max(value) FILTER (source = 'weather' AND variable = 'precipitation') AS rain_mm
FROM readings
GROUP BY ALL
HAVING pm10 IS NOT NULL
