-- uses: updates
SELECT city, day, coalesce(max(n) FILTER (variable = 'pm2_5'), 0) AS hours,
       max(mean) FILTER (variable = 'pm2_5') AS pm2_5, max(mean) FILTER (variable = 'pm10') AS pm10,
       bool_or(is_over) FILTER (variable = 'pm2_5') AS pm2_5_over_who,
       bool_or(is_over) FILTER (variable = 'pm10') AS pm10_over_who, day = max(day) OVER () AS provisional
FROM winner_days
GROUP BY city, day
