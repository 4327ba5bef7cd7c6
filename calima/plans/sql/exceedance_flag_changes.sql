-- uses: history, models, updates, merged
SELECT city, day, pm10 AS old_pm10, mean AS new_pm10, pm10_over_who AS old_over, is_over AS new_over,
       CASE
           WHEN pm10 IS NULL THEN 'added'
           WHEN mean IS NULL THEN 'withdrawn'
           WHEN pm10_over_who <> is_over THEN 'flipped'
           ELSE 'revised'
       END AS change_kind
FROM daily FULL JOIN (SELECT * FROM merged_days WHERE variable = 'pm10') USING (city, day)
WHERE pm10 IS DISTINCT FROM mean OR pm10_over_who IS DISTINCT FROM is_over
