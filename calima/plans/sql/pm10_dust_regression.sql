-- uses: history, models
SELECT city, count(*) AS n,
       CASE WHEN n >= 3 AND count(DISTINCT dust) > 1 THEN regr_slope(pm10, dust) END AS slope,
       avg(pm10) - slope * avg(dust) AS intercept,
       CASE WHEN slope IS NOT NULL AND count(DISTINCT pm10) > 1 THEN regr_r2(pm10, dust) END AS r2
FROM daily
WHERE dust IS NOT NULL AND pm10 IS NOT NULL
GROUP BY city
