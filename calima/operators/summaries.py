"""Per-city metrics for the whole period, computed from daily rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calima.functions.aggregates import arg_max, count_true
from calima.functions.columns import row_count
from calima.functions.decimals import (
    exact,
    finite_or_null,
    rounded,
    rounded_quotient,
    sum_millionths,
)
from calima.operators.frames import Keys
from calima.operators.ranking import top_n_per_group, with_rank

WORST_CITY_COLUMNS = ("city", "pct_days_pm10_over_who", "worst_day", "worst_day_pm10")


def summarize_cities(daily: DataFrame, cities: DataFrame, by: Keys = ()) -> DataFrame:
    """Compute period means, exceedance counts and the worst day for each city in ``cities`` that has daily rows.

    Means are taken over the rounded daily values, so all days have equal weight. ``pm2_5_mean`` is
    ``pm2_5_avg`` before rounding. ``cities`` is joined after aggregating to one row per city.
    """
    metrics = daily.groupBy(*by, "city").agg(
        row_count().alias("days"),
        *[
            rounded("mean", name).alias(f"{name}_avg")
            for name in ("pm2_5", "pm10", "no2")
        ],
        count_true("pm2_5_over_who").alias("days_pm2_5_over_who"),
        count_true("pm10_over_who").alias("days_pm10_over_who"),
        rounded_quotient(count_true("pm10_over_who") * 100, row_count()).alias(
            "pct_days_pm10_over_who"
        ),
        arg_max("day", "pm10").alias("worst_day"),
        F.max("pm10").alias("worst_day_pm10"),
        exact("mean", "pm2_5").alias("pm2_5_mean"),
    )
    return cities.select(*by, "city", "note").join(metrics, [*by, "city"])


def city_summary(daily: DataFrame, cities: DataFrame, by: Keys = ()) -> DataFrame:
    """Add ``pm2_5_rank`` to the output of :func:`summarize_cities`. Rank 1 is the most polluted city."""
    return with_rank(
        summarize_cities(daily, cities, by), "pm2_5_mean", "pm2_5_rank", by
    ).drop("pm2_5_mean")


def rank_worst_cities(summary: DataFrame, count: int = 1, by: Keys = ()) -> DataFrame:
    """Return the top ``count`` cities by PM10 exceedance rate, with a ``position`` per scope if ``by`` is given."""
    sort_cols = [F.col("pct_days_pm10_over_who").desc_nulls_last(), F.col("city")]
    candidates = summary.select(*by, *WORST_CITY_COLUMNS)
    return (
        top_n_per_group(candidates, sort_cols, count, by)
        if by
        else candidates.orderBy(*sort_cols).limit(count)
    )


def weekend_contrast(daily: DataFrame, by: Keys = (), column: str = "no2") -> DataFrame:
    """Compute each city's weekday and weekend means of ``column``, and the ratio of the unrounded means."""
    weekday = F.when(~F.col("weekend"), F.col(column))
    weekend = F.when(F.col("weekend"), F.col(column))
    ratio = rounded_quotient(
        sum_millionths(weekday) * F.count(weekend),
        sum_millionths(weekend) * F.count(weekday),
        places=2,
    )
    overflow_fallback = F.round(
        F.try_divide(exact("mean", weekday), exact("mean", weekend)), 2
    )
    return daily.groupBy(*by, "city").agg(
        rounded("mean", weekday).alias(f"{column}_weekday"),
        rounded("mean", weekend).alias(f"{column}_weekend"),
        F.coalesce(finite_or_null(ratio), overflow_fallback).alias("ratio"),
    )


def compute_monthly_subtotals(daily: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate monthly PM10 per city, with network and month subtotals and a grand total."""
    city_months = (
        daily.dropna(subset="pm10")
        .groupBy("city", F.trunc("day", "month").alias("month"))
        .agg(
            row_count().alias("days"),
            F.count_if("pm10_over_who").alias("days_over"),
            F.sum("pm10").alias("total"),
            F.max("pm10").alias("peak"),
        )
        .join(cities.select("city", "network_id"), "city")
        .withColumn("member", F.col("city"))
    )
    level = (
        F.when(F.grouping("month") == 1, "all")
        .when(F.grouping("network_id") == 1, "month")
        .when(F.grouping("city") == 1, "network")
        .otherwise("city")
    )
    totals = city_months.rollup("month", "network_id", "city").agg(
        F.sum("days").alias("city_days"),
        F.count_distinct("member").alias("city_count"),
        F.sum("days_over").alias("days_over"),
        (F.sum("total") / F.sum("days")).alias("pm10_mean"),
        F.max("peak").alias("pm10_max"),
        level.alias("level"),
    )
    return totals.select("level", *totals.drop("level").columns)
