-- uses: history, models, run_scopes, rules
WITH sizes AS (
    SELECT count(*) AS timeline_rows,
           count(DISTINCT cities.city) * count(DISTINCT day) FILTER (network_id IS NOT NULL) AS grid_rows,
           count(DISTINCT cities.city) AS league_rows
    FROM daily LEFT JOIN cities USING (city)
    HAVING count(*) > 0
)
SELECT 1 AS attempt, 0::BIGINT AS failed_errors, v.failed_errors + v.failed_warnings AS failed_warnings,
       timeline_rows IS NOT NULL AS published, CASE WHEN published THEN 1 END AS visible_attempt, sizes.*
FROM verdicts v LEFT JOIN sizes ON true
UNION ALL
SELECT 2, failed_errors, failed_warnings, may_publish,
       CASE WHEN may_publish THEN 2 WHEN timeline_rows IS NOT NULL THEN 1 END, sizes.*
FROM verdicts LEFT JOIN sizes ON true
