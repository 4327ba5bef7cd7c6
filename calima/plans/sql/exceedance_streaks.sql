-- uses: history, models
SELECT city, min(day) AS start_day, max(day) AS end_day, count(*) AS days, max(pm10) AS peak_pm10,
       row_number() OVER (PARTITION BY city ORDER BY days DESC, start_day) = 1 AS longest
FROM (
    SELECT *, day - row_number() OVER (PARTITION BY city ORDER BY day)::INTEGER AS streak FROM daily WHERE pm10_over_who
)
GROUP BY city, streak
