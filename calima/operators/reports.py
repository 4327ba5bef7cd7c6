"""Datasets for the published report: one per chart, plus the headline metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.measures import PM10
from calima.operators.episodes import with_episode_range
from calima.operators.frames import Keys, merge_by_scope, join_scope_values
from calima.operators.ranking import with_row_number
from calima.operators.summaries import WORST_CITY_COLUMNS, rank_worst_cities

_DAY_LABEL_FORMAT = "dd MMM yyyy"


def timeline(
    daily: DataFrame, ranges: DataFrame, by: Keys = (), limit: float = PM10.daily_limit
) -> DataFrame:
    """Return daily PM10 per city, with the limit and a flag for days within an episode range."""
    return with_episode_range(daily, ranges, by).select(
        *by,
        "city",
        "day",
        "pm10",
        F.lit(float(limit)).alias("pm10_limit"),
        F.col("start_day").isNotNull().alias("in_episode"),
    )


def city_day_grid(daily: DataFrame, summary: DataFrame, by: Keys = ()) -> DataFrame:
    """Build a dense PM10 grid of every city in ``summary`` and every day that any of them reported.

    ``city_position`` ranks cities by ascending mean PM10. The days are collected into one array per scope,
    bounded by the length of the date range, and exploded for each city.
    """
    cities = _with_chart_order(
        summary.select(*by, "city", "pm10_avg"), "pm10_avg", "city_position", by
    )
    cells = daily.select(*by, "city", "day", "pm10")
    date_spine = (
        cells.join(cities, [*by, "city"], "left_semi")
        .groupBy(*by)
        .agg(F.collect_set("day").alias("days"))
    )
    grid = join_scope_values(cities, date_spine, by).withColumn(
        "day", F.explode("days")
    )
    filled = grid.join(cells, [*by, "city", "day"], "left")
    return filled.select(*by, "city", "day", "pm10", "pm10_avg", "city_position")


def exceedance_league(summary: DataFrame, by: Keys = ()) -> DataFrame:
    """Rank cities by ascending percentage of days over the PM10 limit."""
    metric_cols = [
        "pct_days_pm10_over_who",
        "days_pm10_over_who",
        "days_pm2_5_over_who",
        "days",
    ]
    ranked = _with_chart_order(
        summary.select(*by, "city", *metric_cols), metric_cols[0], "position", by
    )
    return ranked.select(*by, "city", "position", *metric_cols)


def weekday_weekend_table(contrast: DataFrame, by: Keys = ()) -> DataFrame:
    """Return weekday and weekend NO2 per city, ranked by ascending weekday mean."""
    ranked = _with_chart_order(contrast.drop("ratio"), "no2_weekday", "position", by)
    return ranked.select(*by, "city", "position", "no2_weekday", "no2_weekend")


def map_points(summary: DataFrame, cities: DataFrame, by: Keys = ()) -> DataFrame:
    """Return the coordinates, note and mean PM10 of each city in ``summary``."""
    locations = cities.select(*by, "city", "lat", "lon", "note")
    return locations.join(summary.select(*by, "city", "pm10_avg"), [*by, "city"])


def headline(
    daily: DataFrame,
    summary: DataFrame,
    contrast: DataFrame,
    episodes: DataFrame,
    cities: DataFrame,
    focus_city: str | None,
    by: Keys = (),
) -> DataFrame:
    """Return one nested row per scope with the period, episode totals, worst city, focus city and labels."""
    period = daily.groupBy(*by).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").alias("days"),
        F.count_distinct("city").alias("cities"),
    )
    worst = rank_worst_cities(summary, 1, by).select(
        *by, F.struct(*WORST_CITY_COLUMNS).alias("worst_city")
    )
    focus = contrast.filter(F.col("city") == focus_city).select(
        *by, F.struct("city", "no2_weekday", "no2_weekend").alias("focus_city")
    )
    count_cols = ["days", "cities", "dust_episode_days", "all_cities_over_who_days"]
    metrics = merge_by_scope(
        [period, episode_totals(episodes, cities, by), worst, focus], by
    ).fillna(0, count_cols)
    return metrics.select(
        *by,
        "first_day",
        "last_day",
        *count_cols,
        "worst_city",
        "focus_city",
        _headline_labels().alias("labels"),
    )


def episode_totals(episodes: DataFrame, cities: DataFrame, by: Keys = ()) -> DataFrame:
    """Count all episode days, and those where the number of cities over the limit equals the total city count."""
    city_counts = cities.groupBy(*by).agg(row_count().alias("listed"))
    days = join_scope_values(episodes, city_counts, by).withColumn(
        "all_over", F.col("cities_over_who") == F.col("listed")
    )
    return days.groupBy(*by).agg(
        row_count().alias("dust_episode_days"),
        F.count_if("all_over").alias("all_cities_over_who_days"),
    )


def flatten_headline(nested: DataFrame) -> DataFrame:
    """Flatten the struct fields of :func:`headline` into top-level columns."""
    return nested.select(
        *nested.drop("worst_city", "focus_city", "labels").columns,
        F.col("worst_city.city").alias("worst_city"),
        F.col("worst_city.pct_days_pm10_over_who").alias("worst_pct"),
        "worst_city.worst_day",
        "worst_city.worst_day_pm10",
        F.col("focus_city.no2_weekday").alias("focus_no2_weekday"),
        F.col("focus_city.no2_weekend").alias("focus_no2_weekend"),
        "labels.*",
    )


def _headline_labels() -> Column:
    percentage = (
        F.bround("worst_city.pct_days_pm10_over_who").cast("int").cast("string")
    )
    return F.struct(
        F.concat(percentage, F.lit("%")).alias("worst_pct_label"),
        F.date_format("first_day", _DAY_LABEL_FORMAT).alias("first_day_label"),
        F.date_format("last_day", _DAY_LABEL_FORMAT).alias("last_day_label"),
    )


def _with_chart_order(
    df: DataFrame, sort_col: str, output_col: str, by: Keys
) -> DataFrame:
    return with_row_number(
        df, [F.col(sort_col).asc_nulls_last(), F.col("city")], output_col, by
    )
