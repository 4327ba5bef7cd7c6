-- uses: updates
SELECT city, variable, count(*) AS pairs, avg(forecast) AS forecast_mean, avg(outcome) AS outcome_mean,
       avg(abs(forecast - outcome)) AS mae, sqrt(avg((forecast - outcome) ^ 2)) AS rmse
FROM (
    SELECT city, variable, arg_max(value, fetched_at) FILTER (fetched_at::DATE = ts::DATE) AS forecast,
           arg_max(value, fetched_at) FILTER (fetched_at::DATE > ts::DATE) AS outcome
    FROM fetches
    WHERE value IS NOT NULL
    GROUP BY city, ts, variable
)
WHERE forecast IS NOT NULL AND outcome IS NOT NULL
GROUP BY ALL
