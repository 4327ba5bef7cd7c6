-- uses: history, models
SELECT first_day, last_day, period.days, period.cities,
       (SELECT count(*) FROM episodes) AS dust_episode_days,
       (SELECT count(*) FROM episodes WHERE cities_over_who IN (SELECT count(*) FROM input_cities))
           AS all_cities_over_who_days,
       worst.city AS worst_city, pct_days_pm10_over_who AS worst_pct, worst_day, worst_day_pm10,
       no2_weekday AS focus_no2_weekday, no2_weekend AS focus_no2_weekend,
       round_even(worst_pct, 0)::INTEGER || '%' AS worst_pct_label,
       strftime(first_day, '%d %b %Y') AS first_day_label, strftime(last_day, '%d %b %Y') AS last_day_label
FROM (SELECT min(day), max(day), count(DISTINCT day), count(DISTINCT city) FROM hourly)
    AS period(first_day, last_day, days, cities)
LEFT JOIN (SELECT * FROM summary ORDER BY pct_days_pm10_over_who DESC, city LIMIT 1) worst ON true
LEFT JOIN contrast ON contrast.city = 'Velthamora'
