-- uses: history, models, updates, merged
SELECT day, CASE WHEN age = 0 THEN 'forecast' WHEN age > 92 THEN 'expired' ELSE 'kept' END AS state,
       count(*) FILTER (origin <> 'inserted') AS rows_before, count(*) FILTER (age <= 92) AS rows_after
FROM (SELECT origin, ts::DATE AS day, max(ts::DATE) OVER () - ts::DATE AS age FROM merged)
GROUP BY ALL
