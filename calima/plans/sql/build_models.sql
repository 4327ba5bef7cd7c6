-- uses: history, models
SELECT 'stg_hourly' AS table_name, count(*) AS row_count, count(DISTINCT city) AS city_count,
       min(day) AS first_day, max(day) AS last_day
FROM hourly
UNION ALL
SELECT 'daily', count(*), count(DISTINCT city), min(day), max(day) FROM daily
UNION ALL
SELECT 'city_summary', count(*), count(DISTINCT city), NULL, NULL FROM summary
UNION ALL
SELECT 'no2_weekday_weekend', count(*), count(DISTINCT city), NULL, NULL FROM contrast
UNION ALL
SELECT 'dust_episodes', count(*), NULL, min(day), max(day) FROM episodes
