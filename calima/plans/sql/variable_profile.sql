-- uses: history, models
SELECT source, variable,
       CASE WHEN count(city) = 0 THEN 'undelivered' WHEN bool_or(known) THEN 'known' ELSE 'uncatalogued' END AS status,
       count(city) AS row_count, count(DISTINCT city) AS city_count, count(city) - count(value) AS missing_values,
       count(city) - count(ts) AS unreadable_ts, min(value) AS min_value, max(value) AS max_value
FROM typed_rows FULL JOIN (SELECT source, variable, true AS known FROM variable_catalog) USING (source, variable)
GROUP BY source, variable
