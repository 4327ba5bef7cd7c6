-- uses: history, models
SELECT city, ts, pm2_5, pm10, no2, o3 FROM hourly WHERE least(pm2_5, pm10, no2, o3) < 0 OR greatest(pm2_5, pm10) > 2000
