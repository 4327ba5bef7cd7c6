-- uses: history, models
SELECT city, day, variable, daily_stat, value_count, round(dividend / (100000 * divisor)) / 10 AS daily_value,
       dividend / (1000000 * divisor) > daily_limit AS over_limit
FROM (
    SELECT city, day, variable, daily_stat, daily_limit, count(value) AS value_count,
           CASE daily_stat WHEN 'max' THEN max(millionths) ELSE sum(millionths) END AS dividend,
           CASE daily_stat WHEN 'mean' THEN count(value) ELSE 1 END AS divisor
    FROM past_readings JOIN variable_catalog USING (source, variable)
    WHERE daily_stat IN ('mean', 'max', 'sum')
    GROUP BY city, day, variable, daily_stat, daily_limit
)
