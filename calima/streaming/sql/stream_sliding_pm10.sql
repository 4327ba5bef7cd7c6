-- uses: updates
SELECT city, time_bucket(INTERVAL 6 HOUR, ts) - to_hours(back) AS window_start, count(*) AS value_count,
       avg(value) AS pm10_mean, max(value) AS pm10_max, sum(value::DECIMAL(28, 6) - 45) > 0 AS over_limit
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM winners WHERE variable = 'pm10' AND value IS NOT NULL)
GROUP BY ALL
