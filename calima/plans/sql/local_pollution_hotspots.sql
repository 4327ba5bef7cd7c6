-- uses: history, models, distances
SELECT own.city, own.day, own.pm10, count(*) AS neighbours, median(near.pm10) AS neighbour_median
FROM daily own
JOIN distances d ON d.city = own.city AND km <= 50
JOIN daily near ON near.city = d.other AND near.day = own.day AND near.pm10 IS NOT NULL
GROUP BY ALL
HAVING neighbours >= 3 AND round(own.pm10 * 10) > 1.5 * median(round(near.pm10 * 10))
