-- uses: history, models
WITH weather AS (SELECT * FROM readings WHERE source = 'weather' AND value IS NOT NULL)
SELECT a.city, a.ts, a.value AS pm10,
       CASE WHEN t.ts >= a.ts - INTERVAL 3 HOUR THEN t.value END AS temp_c,
       CASE WHEN t.ts >= a.ts - INTERVAL 3 HOUR THEN t.ts END AS temp_ts,
       CASE WHEN w.ts >= a.ts - INTERVAL 3 HOUR THEN w.value END AS wind_kmh,
       CASE WHEN w.ts >= a.ts - INTERVAL 3 HOUR THEN w.ts END AS wind_ts
FROM (SELECT * FROM air_values WHERE variable = 'pm10') a
ASOF LEFT JOIN (SELECT * FROM weather WHERE variable = 'temperature_2m') t ON t.city = a.city AND t.ts <= a.ts
ASOF LEFT JOIN (SELECT * FROM weather WHERE variable = 'wind_speed_10m') w ON w.city = a.city AND w.ts <= a.ts
