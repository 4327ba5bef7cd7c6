-- uses: history, models
SELECT city, min(city) OVER same AS group_city, count(*) OVER same AS group_size, len(series) AS value_count
FROM (SELECT city, list((ts, value) ORDER BY ts) AS series FROM air_values WHERE variable = 'pm10' GROUP BY city)
WINDOW same AS (PARTITION BY series)
QUALIFY group_size > 1 AND value_count >= 24
