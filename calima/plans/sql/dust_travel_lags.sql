-- uses: history, models, distances
WITH dust AS (SELECT city, ts, value FROM air_values WHERE variable = 'dust'),
shifted AS (
    SELECT city AS city_a, other AS city_b, value, ts, unnest(range(-6, 7))::INTEGER AS lag_hours
    FROM distances JOIN dust USING (city)
    WHERE km <= 50 AND city < other
)
SELECT city_a, city_b, lag_hours, count(*) AS n, corr(a.value, b.value) AS r
FROM shifted a JOIN dust b ON b.city = city_b AND b.ts = a.ts + to_hours(lag_hours)
GROUP BY city_a, city_b, lag_hours
HAVING n >= 48 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
QUALIFY row_number() OVER (PARTITION BY city_a, city_b ORDER BY round(r, 9) DESC, abs(lag_hours), lag_hours) = 1
