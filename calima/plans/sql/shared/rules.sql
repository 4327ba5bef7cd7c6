-- The eight quality rules for each scope.
scope_hours AS (SELECT * FROM hourly JOIN members USING (run_id, city)),
scope_days AS (SELECT * FROM daily JOIN members USING (run_id, city)),
scope_names AS (
    SELECT scope, count(*) FILTER (source = 'air') AS in_air, count(*) FILTER (source = 'weather') AS in_weather,
           count(*) FILTER (source = 'list') AS in_list
    FROM (SELECT run_id, source, city FROM input_rows UNION SELECT run_id, 'list', city FROM input_cities)
    JOIN members USING (run_id, city)
    GROUP BY scope
),
offences AS (
    SELECT scope, 1 AS position FROM scope_names WHERE in_air <> in_list
    UNION ALL
    SELECT scope, 2 FROM scope_names WHERE in_weather <> in_list
    UNION ALL
    SELECT scope, 3 FROM scope_hours QUALIFY row_number() OVER (PARTITION BY scope, city, ts) = 2
    UNION ALL
    SELECT scope, 4 FROM scope_hours WHERE least(pm2_5, pm10, no2, o3) < 0 OR greatest(pm2_5, pm10) > 2000
    UNION ALL
    SELECT scope, 5 FROM scope_hours WHERE pm2_5 > pm10 + 1
    UNION ALL
    SELECT scope, 6 FROM scope_hours GROUP BY scope, city HAVING 10 * count(pm2_5) < 9 * count(*)
    UNION ALL
    SELECT scope, 7 FROM scope_hours JOIN scopes USING (scope) GROUP BY scope HAVING min(today - day) > 3
    UNION ALL
    SELECT scope, 8 FROM scope_days QUALIFY hours NOT IN (0, 24) AND day > min(day) OVER (PARTITION BY scope)
),
rule_results AS (
    SELECT s.scope, r.position, check_name, severity, count(o.scope) = 0 AS passed, count(o.scope) AS failing_rows
    FROM scopes s
    JOIN (
        VALUES (1, 'air_coverage', 'error'), (2, 'weather_coverage', 'error'), (3, 'unique_hour', 'error'),
               (4, 'plausible_range', 'error'), (5, 'pm2_5_within_pm10', 'warn'), (6, 'completeness', 'error'),
               (7, 'freshness', 'error'), (8, 'full_days', 'warn')
    ) r(position, check_name, severity) ON true
    LEFT JOIN offences o ON o.scope = s.scope AND o.position = r.position
    GROUP BY ALL
),
verdicts AS (
    SELECT scope,
           count(*) FILTER (NOT passed AND severity = 'error') AS failed_errors,
           count(*) FILTER (NOT passed AND severity = 'warn') AS failed_warnings,
           failed_errors = 0 AND scope IN (SELECT scope FROM scope_days) AS may_publish
    FROM rule_results
    GROUP BY scope
)
