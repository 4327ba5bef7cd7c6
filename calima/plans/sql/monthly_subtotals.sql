-- uses: history, models
SELECT CASE grouping(month, network_id, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'network' WHEN 3 THEN 'month' ELSE 'all'
       END AS level,
       month, network_id, city, count(*) AS city_days, count(DISTINCT city) AS city_count,
       count(*) FILTER (pm10_over_who) AS days_over, avg(pm10) AS pm10_mean, max(pm10) AS pm10_max
FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM daily JOIN cities USING (city) WHERE pm10 IS NOT NULL)
GROUP BY ROLLUP (month, network_id, city)
HAVING city_days > 0
