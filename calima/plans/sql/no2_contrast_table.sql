-- uses: history, models
SELECT city, row_number() OVER (ORDER BY no2_weekday, city) AS position, no2_weekday, no2_weekend FROM contrast
