-- uses: updates
SELECT network_id, day, count(*) FILTER (pm10.is_over) AS cities_over_who,
       avg(dust.mean / pm10.mean) FILTER (pm10.mean <> 0) AS dust_share, max(pm10.mean) AS max_pm10
FROM (SELECT * FROM winner_days WHERE variable = 'pm10') pm10
LEFT JOIN (SELECT * FROM winner_days WHERE variable = 'dust') dust USING (city, day)
JOIN cities USING (city)
GROUP BY ALL
HAVING cities_over_who >= 3 AND round(dust_share, 12) > 0.3
