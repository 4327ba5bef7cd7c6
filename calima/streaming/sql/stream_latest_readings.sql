-- uses: updates
SELECT city, variable, ts, value, fetched_at
FROM typed_updates
WHERE value IS NOT NULL AND ts <= fetched_at
QUALIFY row_number() OVER (PARTITION BY city, variable ORDER BY ts DESC, fetched_at DESC, value DESC) = 1
