"""Streaming table builders. Each takes streaming DataFrames and a warehouse, and returns a :class:`LiveTable`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.functions.decimals import exact, finite_or_null
from calima.functions.times import to_day, to_epoch_seconds
from calima.measures import DUST, PARTICLES, PM10, RAIN, WIND
from calima.operators.episodes import DEFAULT_RULE, EpisodeRule, regional_days
from calima.operators.frames import Keys, broadcast_if_small, union_by_name
from calima.operators.revisions import newest
from calima.operators.rollups import aggregate_daily_from_readings
from calima.operators.staging import (
    measure_columns,
    filter_variables,
    parse_raw_rows,
    with_parsed_ts,
)
from calima.sources.warehouse import Warehouse
from calima.streaming.live import (
    LiveTable,
    create_recomputed_table,
    create_upsert_table,
)
from calima.workflows.history import NUM_BUCKETS


def build_current_conditions(
    updates: DataFrame, warehouse: Warehouse, buckets: int = NUM_BUCKETS
) -> LiveTable:
    """Build a table of the latest value per city and variable, excluding values that were forecasts at fetch time."""
    observed = parse_raw_rows(updates).filter(
        F.col("value").isNotNull() & (F.col("ts") <= F.col("fetched_at"))
    )
    latest = observed.groupBy("city", "variable").agg(
        F.max(F.struct("ts", "fetched_at", "value")).alias("latest")
    )
    changes = latest.select(
        "city", "variable", "latest.ts", "latest.value", "latest.fetched_at"
    )
    return create_upsert_table(
        changes, warehouse, "current_conditions", ["city", "variable"], buckets=buckets
    )


def build_feed_counters(
    updates: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    late_after_days: int = 3,
) -> LiveTable:
    """Count invalid timestamps, missing values, out-of-range values and late rows per fetch day and variable."""
    value = finite_or_null("value")
    fetch_day = to_day("fetched_at")
    counters = (
        with_parsed_ts(updates)
        .join(
            broadcast_if_small(catalog.select("variable", "min_valid", "max_valid")),
            "variable",
            "left",
        )
        .groupBy(fetch_day.alias("fetch_day"), "variable")
        .agg(
            row_count().alias("row_count"),
            F.count_if(F.col("ts").isNull()).alias("unreadable_ts"),
            F.count_if(value.isNull()).alias("missing_values"),
            F.count_if(
                (value < F.col("min_valid")) | (value > F.col("max_valid"))
            ).alias("out_of_range"),
            F.count_if(F.datediff(fetch_day, to_day("ts")) > late_after_days).alias(
                "late_rows"
            ),
        )
    )
    return create_upsert_table(
        counters, warehouse, "feed_counters", ["fetch_day", "variable"], "fetch_day"
    )


def build_daily_particulates(updates: DataFrame, warehouse: Warehouse) -> LiveTable:
    """Aggregate daily PM2.5 and PM10 with exceedance flags. The table's latest day is marked ``provisional``."""

    def aggregate_daily(readings: DataFrame) -> DataFrame:
        return aggregate_daily_from_readings(readings, PARTICLES).drop("weekend")

    table = create_recomputed_table(
        parse_raw_rows(updates), warehouse, "daily_particles", newest, aggregate_daily
    )
    return table.viewed_as(
        lambda df: df.withColumn(
            "provisional", F.col("day") == df.agg(F.max("day")).scalar()
        )
    )


def build_sliding_pm10(
    updates: DataFrame, warehouse: Warehouse, slide_hours: int = 6
) -> LiveTable:
    """Compute mean PM10 over 24-hour windows that slide by ``slide_hours``.

    Windows are partitioned by start day, so each reading is duplicated into its own day and the previous one.
    """

    def aggregate_windows(readings: DataFrame) -> DataFrame:
        return (
            readings.dropna(subset="value")
            .withColumn("window", F.window("ts", "24 hours", f"{slide_hours} hours"))
            .filter(to_day("window.start") == F.col("day"))
            .groupBy("city", "day", F.col("window.start").alias("window_start"))
            .agg(
                row_count().alias("value_count"),
                exact("mean", "value").alias("pm10_mean"),
                F.max("value").alias("pm10_max"),
                (exact("mean", "value") > PM10.daily_limit).alias("over_limit"),
            )
        )

    pm10_readings = parse_raw_rows(filter_variables(updates, [PM10]))
    facts = pm10_readings.withColumn(
        "day", F.explode(F.array(F.date_sub("day", 1), "day"))
    )
    return create_recomputed_table(
        facts, warehouse, "sliding_pm10", newest, aggregate_windows
    ).viewed_as(lambda df: df.drop("day"))


def build_dust_alerts(
    updates: DataFrame,
    cities: DataFrame,
    warehouse: Warehouse,
    rule: EpisodeRule = DEFAULT_RULE,
) -> LiveTable:
    """Build a table of network-days that currently qualify as dust episodes. A revision can retract an alert."""

    def deduplicate_and_enrich(facts: DataFrame) -> DataFrame:
        return newest(facts.drop("network_id")).join(
            cities.select("city", "network_id"), "city"
        )

    def detect_episodes(readings: DataFrame) -> DataFrame:
        daily = aggregate_daily_from_readings(readings, [PM10, DUST], ["network_id"])
        return (
            regional_days(daily, ["network_id"]).filter(rule.holds()).drop("worst_city")
        )

    facts = parse_raw_rows(filter_variables(updates, [PM10, DUST]))
    return create_recomputed_table(
        facts,
        warehouse,
        "dust_alerts",
        deduplicate_and_enrich,
        detect_episodes,
        ["network_id", "day"],
    )


def build_aligned_hours(
    air: DataFrame, weather: DataFrame, warehouse: Warehouse
) -> LiveTable:
    """Combine hourly PM10 with wind and rain readings, regardless of arrival order.

    A stream-stream outer join would need a watermark and drop late rows, so the streams are unioned and aggregated.
    """
    measures = [PM10, WIND, RAIN]

    def aggregate_hourly(facts: DataFrame) -> DataFrame:
        return facts.groupBy("city", "ts", "day").agg(
            *[F.max(m.column).alias(m.column) for m in measures]
        )

    readings = parse_raw_rows(
        union_by_name(
            [filter_variables(air, [PM10]), filter_variables(weather, [WIND, RAIN])]
        )
    )
    facts = readings.dropna(subset="value").select(
        "city", "ts", "day", *measure_columns(measures)
    )
    table = create_recomputed_table(
        facts,
        warehouse,
        "aligned_hours",
        aggregate_hourly,
        lambda df: df.dropna(subset=PM10.column),
    )
    return table.viewed_as(lambda df: df.drop("day"))


def build_high_pm10_sessions(
    air: DataFrame,
    warehouse: Warehouse,
    threshold: float = PM10.daily_limit,
    max_gap_hours: int = 3,
) -> LiveTable:
    """Sessionize high PM10 readings per city, allowing at most ``max_gap_hours`` between readings.

    Stored sessions are split at midnight, so a late reading rewrites one day regardless of session length.
    The partial sessions are merged on read.
    """

    def deduplicate(facts: DataFrame) -> DataFrame:
        return facts.groupBy("city", "ts", "day").agg(F.max("value").alias("value"))

    def sessionize(readings: DataFrame) -> DataFrame:
        session_columns = {
            "start_ts": F.col("ts"),
            "end_ts": F.col("ts"),
            "high_hours": F.lit(1),
            "peak_pm10": F.col("value"),
        }
        return _merge_sessions(
            readings.withColumns(session_columns), ["city", "day"], max_gap_hours
        )

    high_readings = (
        parse_raw_rows(filter_variables(air, [PM10]))
        .filter(F.col("value") > threshold)
        .drop("variable")
    )
    daily_sessions = create_recomputed_table(
        high_readings, warehouse, "high_pm10_sessions", deduplicate, sessionize
    )
    return daily_sessions.viewed_as(
        lambda df: _merge_sessions(df, ["city"], max_gap_hours)
    )


def _merge_sessions(sessions: DataFrame, keys: Keys, max_gap_hours: int) -> DataFrame:
    gap_duration = F.make_interval(
        hours=F.lit(max_gap_hours),
        secs=to_epoch_seconds("end_ts") - to_epoch_seconds("start_ts"),
    )
    merged = sessions.groupBy(*keys, F.session_window("start_ts", gap_duration)).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("high_hours").alias("high_hours"),
        F.max("peak_pm10").alias("peak_pm10"),
    )
    return merged.drop("session_window")
