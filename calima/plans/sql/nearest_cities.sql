-- uses: distances
SELECT city, row_number() OVER (PARTITION BY city ORDER BY round(km, 3), other)::INTEGER AS position,
       other AS neighbour, round(km, 3) AS distance_km
FROM distances
QUALIFY position <= 3
