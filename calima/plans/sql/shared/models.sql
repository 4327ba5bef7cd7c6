-- The model tables of each run. Exact arithmetic is done on integers: millionths of hourly values and
-- tenths of daily ones.
typed_rows AS (
    SELECT run_id, source, city, variable,
           CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
               THEN TRY_CAST(ts AS TIMESTAMP)
           END AS ts,
           CASE WHEN isfinite(value) THEN value END AS value
    FROM input_rows
),
readings AS (
    SELECT run_id, source, city, ts, ts::DATE AS day, variable, max(value) AS value, count(*) AS copies,
           (max(value)::DECIMAL(28, 6) * 1000000)::HUGEINT AS millionths
    FROM typed_rows
    WHERE ts IS NOT NULL
    GROUP BY ALL
),
past_readings AS (
    SELECT * FROM readings QUALIFY day < max(day) FILTER (source = 'air') OVER (PARTITION BY run_id)
),
air_values AS (SELECT * FROM past_readings WHERE source = 'air' AND value IS NOT NULL),
hourly AS (
    SELECT run_id, city, ts, day,
           max(value) FILTER (source = 'air' AND variable = 'pm2_5') AS pm2_5,
           max(value) FILTER (source = 'air' AND variable = 'pm10') AS pm10,
           max(value) FILTER (source = 'air' AND variable = 'nitrogen_dioxide') AS no2,
           max(value) FILTER (source = 'air' AND variable = 'ozone') AS o3,
           max(value) FILTER (source = 'air' AND variable = 'dust') AS dust,
           max(value) FILTER (source = 'air' AND variable = 'european_aqi') AS eaqi,
           max(value) FILTER (source = 'weather' AND variable = 'temperature_2m') AS temp_c,
           max(value) FILTER (source = 'weather' AND variable = 'wind_speed_10m') AS wind_kmh,
           max(value) FILTER (source = 'weather' AND variable = 'precipitation') AS rain_mm
    FROM past_readings
    GROUP BY ALL
    HAVING bool_or(source = 'air')
),
variable_days AS (
    SELECT run_id, city, day, source || '.' || variable AS name, count(value) AS n, sum(millionths) AS total,
           sign(total) * ((abs(total) + 50000 * n) // nullif(100000 * n, 0)) / 10 AS mean,
           round(max(value::DECIMAL(28, 6)), 1)::DOUBLE AS peak,
           round(sum(value::DECIMAL(28, 6)), 1)::DOUBLE AS amount
    FROM past_readings SEMI JOIN hourly USING (run_id, city, ts)
    GROUP BY run_id, city, day, name
),
daily AS (
    SELECT run_id, city, day,
           coalesce(max(n) FILTER (name = 'air.pm2_5'), 0) AS hours,
           max(mean) FILTER (name = 'air.pm2_5') AS pm2_5,
           max(mean) FILTER (name = 'air.pm10') AS pm10,
           max(mean) FILTER (name = 'air.nitrogen_dioxide') AS no2,
           max(peak) FILTER (name = 'air.ozone') AS o3_max,
           max(mean) FILTER (name = 'air.dust') AS dust,
           max(mean) FILTER (name = 'weather.temperature_2m') AS temp_c,
           max(peak) FILTER (name = 'weather.wind_speed_10m') AS wind_max_kmh,
           max(amount) FILTER (name = 'weather.precipitation') AS rain_mm,
           bool_or(total > 15000000 * n) FILTER (name = 'air.pm2_5') AS pm2_5_over_who,
           bool_or(total > 45000000 * n) FILTER (name = 'air.pm10') AS pm10_over_who,
           isodow(day) > 5 AS weekend
    FROM variable_days
    GROUP BY ALL
),
summary AS (
    SELECT run_id, city, note, count(*) AS days,
           round(sum((pm2_5 * 10)::BIGINT) / count(pm2_5)) / 10 AS pm2_5_avg,
           round(sum((pm10 * 10)::BIGINT) / count(pm10)) / 10 AS pm10_avg,
           round(sum((no2 * 10)::BIGINT) / count(no2)) / 10 AS no2_avg,
           sum(CASE pm2_5_over_who WHEN true THEN 1 WHEN false THEN 0 END)::BIGINT AS days_pm2_5_over_who,
           sum(CASE pm10_over_who WHEN true THEN 1 WHEN false THEN 0 END)::BIGINT AS days_pm10_over_who,
           (2000 * days_pm10_over_who + days) // (2 * days) / 10 AS pct_days_pm10_over_who,
           first(day ORDER BY pm10 DESC, day) FILTER (pm10 IS NOT NULL) AS worst_day,
           max(pm10) AS worst_day_pm10,
           rank() OVER (PARTITION BY run_id ORDER BY sum((pm2_5 * 10)::BIGINT) / count(pm2_5) DESC) AS pm2_5_rank
    FROM daily JOIN input_cities USING (run_id, city)
    GROUP BY run_id, city, note
),
contrast AS (
    SELECT city, round(work_total / work_days) / 10 AS no2_weekday, round(rest_total / rest_days) / 10 AS no2_weekend,
           round(100 * work_total * rest_days / nullif(rest_total * work_days, 0)) / 100 AS ratio
    FROM (
        SELECT city,
               sum((no2 * 10)::BIGINT) FILTER (isodow(day) <= 5) AS work_total,
               count(no2) FILTER (isodow(day) <= 5) AS work_days,
               sum((no2 * 10)::BIGINT) FILTER (isodow(day) > 5) AS rest_total,
               count(no2) FILTER (isodow(day) > 5) AS rest_days
        FROM daily
        GROUP BY run_id, city
    )
),
episodes AS (
    SELECT run_id, day, count(city) FILTER (pm10_over_who) AS cities_over_who, max(pm10) AS max_pm10,
           first(city ORDER BY pm10 DESC, city) AS worst_city,
           round(avg(dust / pm10) FILTER (pm10 <> 0), 12) AS share
    FROM daily
    GROUP BY ALL
    HAVING cities_over_who >= 3 AND share > 0.3
),
episode_spans AS (
    SELECT run_id, start_day, max(day) AS end_day, count(*) AS episode_days
    FROM episodes
    ASOF JOIN (
        SELECT run_id AS run, day AS start_day FROM episodes
        QUALIFY coalesce(day - lag(day) OVER (PARTITION BY run_id ORDER BY day) > 2, true)
    ) ON run = run_id AND day >= start_day
    GROUP BY ALL
),
timeline AS (
    SELECT d.*, start_day, end_day, start_day IS NOT NULL AS in_episode
    FROM daily d LEFT JOIN episode_spans s ON s.run_id = d.run_id AND day BETWEEN start_day AND end_day
)
