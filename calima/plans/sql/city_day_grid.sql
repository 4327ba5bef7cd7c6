-- uses: history, models
SELECT city, day, pm10, pm10_avg, city_position
FROM (
    SELECT city, pm10_avg, row_number() OVER (ORDER BY pm10_avg, city) AS city_position,
           unnest((SELECT list(DISTINCT day) FROM daily JOIN cities USING (city))) AS day
    FROM summary
)
LEFT JOIN daily USING (city, day)
