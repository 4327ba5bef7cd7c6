-- uses: history, models
WITH expected AS (
    SELECT city, unnest((SELECT range(min(day), max(day) + 1, INTERVAL 1 HOUR) FROM hourly)) AS ts
    FROM (SELECT DISTINCT city FROM hourly)
),
missing AS (
    SELECT city, ts, day IS NULL AS absent, ts - to_hours(row_number() OVER (PARTITION BY city ORDER BY ts)) AS gap
    FROM expected LEFT JOIN hourly USING (city, ts)
    WHERE pm2_5 IS NULL
)
SELECT city, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS missing_hours,
       count(*) FILTER (absent) AS absent_hours
FROM missing
GROUP BY city, gap
