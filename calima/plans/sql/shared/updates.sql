-- Later downloads: each reading's value per fetch, the winning fetch, and daily means of the winners.
typed_updates AS (
    SELECT city, variable, fetched_at,
           CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
               THEN TRY_CAST(ts AS TIMESTAMP)
           END AS ts,
           CASE WHEN isfinite(value) THEN value END AS value
    FROM air_updates
),
fetches AS (
    SELECT city, ts, variable, fetched_at, max(value) AS value FROM typed_updates WHERE ts IS NOT NULL GROUP BY ALL
),
winners AS (SELECT * FROM fetches QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY city, ts, variable)),
winner_days AS (
    SELECT city, ts::DATE AS day, variable, count(value) AS n,
           round((sum(value::DECIMAL(28, 6)) * 1000000)::HUGEINT / (100000 * n)) / 10 AS mean,
           sum(value::DECIMAL(28, 6)) > n * CASE variable WHEN 'pm10' THEN 45 ELSE 15 END AS is_over
    FROM winners
    GROUP BY city, day, variable
)
