-- uses: history, models
WITH known AS (
    SELECT city, variable, ts, value, lead(value) OVER in_order AS next_value,
           date_diff('hour', ts, lead(ts) OVER in_order) AS span
    FROM air_values
    WHERE variable IN ('pm2_5', 'pm10') AND ts = date_trunc('hour', ts)
    WINDOW in_order AS (PARTITION BY city, variable ORDER BY ts)
)
SELECT city, variable, ts, value, false AS filled FROM known
UNION ALL
SELECT city, variable, ts + to_hours(step), (value * (span - step) + next_value * step) / span, true
FROM known JOIN (VALUES (1), (2), (3)) steps(step) ON step < span AND span <= 4
