-- uses: history, models
WITH network_days AS (
    SELECT network_id, day, count(city) FILTER (pm10_over_who) AS cities_over, max(pm10) AS peak
    FROM daily JOIN cities USING (city)
    GROUP BY ALL
    HAVING cities_over >= 3 AND round(avg(dust / pm10) FILTER (pm10 <> 0), 12) > 0.3
),
starts AS (
    SELECT network_id AS network, day AS start_day FROM network_days
    QUALIFY coalesce(day - lag(day) OVER (PARTITION BY network_id ORDER BY day) > 2, true)
)
SELECT network_id, start_day, max(day) AS end_day, count(*) AS episode_days, max(cities_over) AS peak_cities,
       max(peak) AS max_pm10
FROM network_days ASOF JOIN starts ON network = network_id AND day >= start_day
GROUP BY ALL
