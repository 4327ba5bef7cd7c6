WITH matched AS (
    SELECT file_id,
           regexp_extract(line_text || ',', '^' || repeat('("(?:[^"]|"")*"|[^",][^,]*|),', 4) || '$',
                          ['a', 'b', 'c', 'd']) AS m
    FROM csv_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){4}')
),
unquoted AS (
    SELECT file_id,
           [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN [m.a, m.b, m.c, m.d]] AS fields
    FROM matched
)
SELECT file_id, fields[1] AS city, fields[2] AS ts, fields[3] AS variable, TRY_CAST(fields[4] AS DOUBLE) AS value
FROM unquoted
WHERE fields[4] IS NULL OR (regexp_full_match(fields[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(value))
