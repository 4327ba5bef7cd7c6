-- uses: history, models
SELECT city, row_number() OVER (ORDER BY pct_days_pm10_over_who, city) AS position, pct_days_pm10_over_who,
       days_pm10_over_who, days_pm2_5_over_who, days
FROM summary
