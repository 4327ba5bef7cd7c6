-- Saved responses taken apart into items, arrays and entries, and what becomes of each response.
city_lists AS (
    SELECT run_id, count(*) AS listed, count(DISTINCT city) = count(*) AS sound FROM run_cities GROUP BY run_id
),
list_items AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY pos) AS item FROM run_cities),
bodies AS (
    SELECT run_id, source, coalesce(listed, 0) AS expected, coalesce(sound, true) AS sound,
           CASE json_type(document)
               WHEN 'ARRAY' THEN json_extract(document, '$[*]')
               WHEN 'OBJECT' THEN [document]
           END AS items
    FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM responses) LEFT JOIN city_lists USING (run_id)
),
response_items AS (
    SELECT run_id, source, item, json_extract(content, '$.hourly') AS hourly,
           CASE WHEN json_type(content, '$.hourly.time') = 'ARRAY'
               THEN json_extract_string(content, '$.hourly.time[*]')
           END AS times
    FROM (SELECT run_id, source, unnest(items) AS content, generate_subscripts(items, 1) AS item FROM bodies)
),
response_arrays AS (
    SELECT run_id, source, item, times, member.key AS variable,
           CASE WHEN member.type = 'ARRAY' THEN json_extract_string(member.value, '$[*]') END AS texts
    FROM response_items, json_each(hourly) AS member
    WHERE times IS NOT NULL AND member.key <> 'time'
),
response_entries AS (
    SELECT run_id, source, item, variable, unnest(times) AS ts, unnest(texts) AS entry FROM response_arrays
),
response_faults AS (
    SELECT run_id, source, 1 AS precedence, 'malformed' AS fault FROM bodies WHERE items IS NULL
    UNION ALL
    SELECT run_id, source, 2, 'wrong_count' FROM bodies WHERE len(items) <> expected
    UNION ALL
    SELECT run_id, source, 3, 'missing_key' FROM response_items WHERE times IS NULL
    UNION ALL
    SELECT run_id, source, 4, 'ragged' FROM response_arrays WHERE len(texts) IS DISTINCT FROM len(times)
    UNION ALL
    SELECT run_id, source, 5, 'bad_entry' FROM (SELECT run_id, source, unnest(times) AS ts FROM response_items)
    WHERE TRY_CAST(ts AS TIMESTAMP) IS NULL
       OR NOT regexp_full_match(ts, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
    UNION ALL
    SELECT run_id, source, 5, 'bad_entry' FROM response_entries
    WHERE NOT regexp_full_match(entry, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
),
response_status AS (
    SELECT run_id, source, expected, len(items) AS got, coalesce(fault, 'ok') AS status,
           fault IS NULL AND sound AS loads
    FROM bodies
    LEFT JOIN (
        SELECT run_id, source, arg_min(fault, precedence) AS fault FROM response_faults GROUP BY ALL
    ) USING (run_id, source)
),
loaded_rows AS (
    SELECT run_id, source, city, ts, variable, TRY_CAST(entry AS DOUBLE) AS value
    FROM response_entries JOIN response_status USING (run_id, source) JOIN list_items USING (run_id, item)
    WHERE loads
)
