-- uses: history, models
SELECT day, cities_over_who, max_pm10, worst_city, round(round(share * 100, 10)) AS dust_share_pct FROM episodes
