-- uses: history, models
WITH high AS (SELECT city, ts, value FROM readings WHERE source = 'air' AND variable = 'pm10' AND value > 45),
starts AS (
    SELECT city AS place, ts AS start_ts FROM high
    QUALIFY coalesce(ts - lag(ts) OVER (PARTITION BY city ORDER BY ts) > INTERVAL 3 HOUR, true)
)
SELECT city, start_ts, max(ts) AS end_ts, count(*) AS high_hours, max(value) AS peak_pm10
FROM high ASOF JOIN starts ON place = city AND ts >= start_ts
GROUP BY ALL
