-- uses: history, models
SELECT city, hour(ts)::INTEGER AS hour_of_day,
       count(*) FILTER (isodow(ts) <= 5) AS weekday_values, count(*) FILTER (isodow(ts) > 5) AS weekend_values,
       avg(value) FILTER (isodow(ts) <= 5) AS weekday_mean, avg(value) FILTER (isodow(ts) > 5) AS weekend_mean
FROM air_values
WHERE variable = 'nitrogen_dioxide'
GROUP BY ALL
