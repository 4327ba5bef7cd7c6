-- uses: history, models
SELECT count(*) AS n, CASE WHEN count(DISTINCT dust) > 1 AND count(DISTINCT pm10) > 1 THEN corr(dust, pm10) END AS r
FROM daily
WHERE dust IS NOT NULL AND pm10 IS NOT NULL
