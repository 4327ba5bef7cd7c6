-- uses: history, models
SELECT start_day, city, end_day, count(*) AS days, count(*) FILTER (pm10_over_who) AS days_over,
       avg(pm10) AS mean_pm10, max(pm10) AS peak_pm10, first(day ORDER BY pm10 DESC, day) AS peak_day,
       (SELECT avg(pm10) FROM timeline quiet WHERE quiet.city = hit.city AND NOT in_episode) AS baseline_pm10
FROM timeline hit
WHERE in_episode AND pm10 IS NOT NULL
GROUP BY start_day, city, end_day
