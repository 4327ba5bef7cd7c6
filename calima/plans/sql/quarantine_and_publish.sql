-- uses: history, models
WITH judged AS (
    SELECT *, coalesce(least(pm2_5, pm10, no2, o3) < 0 OR greatest(pm2_5, pm10) > 2000, false) AS implausible
    FROM hourly
),
kept_cities AS (
    SELECT city, count(*) FILTER (NOT implausible) AS kept_hours, count(*) FILTER (implausible) AS quarantined_hours
    FROM judged JOIN cities USING (city)
    GROUP BY city
    HAVING 10 * count(pm2_5) FILTER (NOT implausible) >= 9 * kept_hours
),
tenths AS (
    SELECT city, day,
           round(sum((pm2_5 * 1e6)::HUGEINT) / (100000 * count(pm2_5))) AS fine,
           round(sum((pm10 * 1e6)::HUGEINT) / (100000 * count(pm10))) AS coarse,
           round(sum((no2 * 1e6)::HUGEINT) / (100000 * count(no2))) AS gas,
           sum(pm2_5::DECIMAL(28, 6)) > 15 * count(pm2_5) AS fine_over,
           sum(pm10::DECIMAL(28, 6)) > 45 * count(pm10) AS coarse_over
    FROM judged
    WHERE NOT implausible
    GROUP BY ALL
)
SELECT city, kept_hours, quarantined_hours, count(*) AS days,
       round(avg(fine)) / 10 AS pm2_5_avg, round(avg(coarse)) / 10 AS pm10_avg, round(avg(gas)) / 10 AS no2_avg,
       sum(fine_over::INTEGER)::BIGINT AS days_pm2_5_over_who, sum(coarse_over::INTEGER)::BIGINT AS days_pm10_over_who,
       (2000 * days_pm10_over_who + days) // (2 * days) / 10 AS pct_days_pm10_over_who,
       first(day ORDER BY coarse DESC, day) FILTER (coarse IS NOT NULL) AS worst_day,
       max(coarse) / 10 AS worst_day_pm10, rank() OVER (ORDER BY avg(fine) DESC) AS pm2_5_rank
FROM tenths JOIN kept_cities USING (city)
GROUP BY city, kept_hours, quarantined_hours
