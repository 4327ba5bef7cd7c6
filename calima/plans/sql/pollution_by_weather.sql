-- uses: history, models
SELECT city, CASE WHEN wind_kmh < 10 THEN 'calm' WHEN wind_kmh < 20 THEN 'moderate' ELSE 'strong' END AS wind_class,
       rain_mm > 0 AS wet, count(*) AS hours, avg(pm10) AS pm10_mean, avg(dust) AS dust_mean, avg(no2) AS no2_mean
FROM hourly
WHERE pm10 IS NOT NULL AND wind_kmh IS NOT NULL AND rain_mm IS NOT NULL
GROUP BY ALL
