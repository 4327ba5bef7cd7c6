-- uses: history, models
SELECT city, ts, count(pm2_5) OVER last_day AS pm2_5_values, count(pm10) OVER last_day AS pm10_values,
       avg(pm2_5) OVER last_day AS pm2_5_24h, avg(pm10) OVER last_day AS pm10_24h,
       sum(pm2_5::DECIMAL(28, 6) - 15) OVER last_day > 0 AS pm2_5_over,
       sum(pm10::DECIMAL(28, 6) - 45) OVER last_day > 0 AS pm10_over
FROM hourly
WINDOW last_day AS (PARTITION BY city ORDER BY ts RANGE INTERVAL '23:59:59' PRECEDING)
