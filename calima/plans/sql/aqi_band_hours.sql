-- uses: history, models
SELECT city,
       ['good', 'fair', 'moderate', 'poor', 'very_poor', 'extremely_poor']
           [least(greatest(ceil(value / 20), 1), 6)::INTEGER] AS band,
       count(*) AS hours, hours / sum(hours) OVER (PARTITION BY city) AS share
FROM air_values
WHERE variable = 'european_aqi'
GROUP BY city, band
