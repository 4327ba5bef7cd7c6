-- uses: history, models, updates, merged
SELECT city, day, coalesce(max(n) FILTER (variable = 'pm2_5'), 0) AS hours,
       max(mean) FILTER (variable = 'pm2_5') AS pm2_5, max(mean) FILTER (variable = 'pm10') AS pm10,
       max(mean) FILTER (variable = 'nitrogen_dioxide') AS no2, max(mean) FILTER (variable = 'dust') AS dust,
       bool_or(is_over) FILTER (variable = 'pm2_5') AS pm2_5_over_who,
       bool_or(is_over) FILTER (variable = 'pm10') AS pm10_over_who, bool_or(touched) AS touched
FROM merged_days
GROUP BY ALL
