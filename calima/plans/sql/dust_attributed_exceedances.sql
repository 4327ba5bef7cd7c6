-- uses: history, models
SELECT city, count(*) FILTER (pm10_over_who) AS days_over,
       count(*) FILTER (pm10_over_who AND round(pm10 - dust, 1) <= 45) AS dust_days,
       count(*) FILTER (pm10_over_who AND round(pm10 - dust, 1) > 45) AS local_days,
       count(*) FILTER (pm10_over_who AND dust IS NULL) AS unknown_days,
       avg(greatest(pm10 - dust, 0)) FILTER (dust IS NOT NULL) AS remainder_mean
FROM daily
WHERE pm10 IS NOT NULL
GROUP BY city
