-- uses: history, models
SELECT city, variable, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hours, value
FROM (
    SELECT *, ts - to_hours(row_number() OVER (PARTITION BY city, variable, value ORDER BY ts)) AS run
    FROM air_values
    WHERE variable IN ('pm2_5', 'pm10', 'nitrogen_dioxide') AND ts = date_trunc('hour', ts) AND value <> 0
)
GROUP BY city, variable, value, run
HAVING count(*) >= 6
