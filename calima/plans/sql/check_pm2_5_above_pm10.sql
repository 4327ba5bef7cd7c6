-- uses: history, models
SELECT city, ts, pm2_5, pm10 FROM hourly WHERE pm2_5 > pm10 + 1
