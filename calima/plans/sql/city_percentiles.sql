-- uses: history, models
SELECT city, variable, count(*) AS n, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.9) AS p90,
       quantile_cont(value, 0.98) AS p98
FROM air_values
WHERE variable IN ('pm2_5', 'pm10', 'nitrogen_dioxide', 'ozone')
GROUP BY ALL
