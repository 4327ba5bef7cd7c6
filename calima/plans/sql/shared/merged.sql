-- The air history with the later downloads merged in, and its daily means before the forecast day.
merged AS (
    SELECT city, ts, variable, CASE WHEN fetched_at IS NULL THEN r.value ELSE w.value END AS value, fetched_at,
           CASE WHEN fetched_at IS NULL THEN 'kept' WHEN copies IS NULL THEN 'inserted' ELSE 'updated' END AS origin
    FROM (SELECT * FROM readings WHERE source = 'air') r FULL JOIN winners w USING (city, ts, variable)
),
merged_days AS (
    SELECT city, ts::DATE AS day, variable, count(value) AS n, count(fetched_at) > 0 AS touched,
           round((sum(value::DECIMAL(28, 6)) * 1000000)::HUGEINT / (100000 * n)) / 10 AS mean,
           sum(value::DECIMAL(28, 6)) > n * CASE variable WHEN 'pm10' THEN 45 ELSE 15 END AS is_over
    FROM merged
    WHERE ts::DATE < (SELECT max(ts)::DATE FROM merged)
    GROUP BY city, day, variable
)
