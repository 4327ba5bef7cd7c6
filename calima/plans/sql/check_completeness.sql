-- uses: history, models
SELECT city, count(*) AS hour_rows, count(pm2_5) AS pm2_5_values, pm2_5_values / hour_rows AS share,
       10 * pm2_5_values >= 9 * hour_rows AS passed
FROM hourly
GROUP BY city
