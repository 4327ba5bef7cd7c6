-- uses: history
SELECT source, expected, count(city) AS found, found = expected AS passed,
       expected - count(network_id) AS missing, found - count(network_id) AS unknown
FROM (SELECT unnest(['air', 'weather']) AS source, count(*) AS expected FROM cities)
LEFT JOIN (SELECT DISTINCT source, city FROM input_rows) USING (source)
LEFT JOIN cities USING (city)
GROUP BY source, expected
