-- uses: history, models
SELECT network_id,
       row_number() OVER (PARTITION BY network_id ORDER BY pct_days_pm10_over_who DESC, city)::INTEGER AS position,
       city, pct_days_pm10_over_who, worst_day, worst_day_pm10
FROM summary JOIN cities USING (city)
QUALIFY position <= 3
