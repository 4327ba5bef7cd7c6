-- uses: history, models
SELECT city, day, count(*) AS windows, max(mean) AS o3_8h_max, first(ts ORDER BY mean DESC, ts) AS peak_end
FROM (
    SELECT city, day, ts, sum(millionths) OVER eight_hours / (1000000 * count(*) OVER eight_hours) AS mean
    FROM air_values
    WHERE variable = 'ozone'
    WINDOW eight_hours AS (PARTITION BY city ORDER BY ts RANGE INTERVAL '07:59:59' PRECEDING)
    QUALIFY count(*) OVER eight_hours >= 6
)
GROUP BY ALL
