"""Upsert revised readings from later downloads.

A version of a reading is its ``(fetched_at, value)``. The latest fetch takes precedence, with ties broken by the
greatest finite value. Because this is a max aggregation, merging is order-independent and idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.functions.decimals import exact, rounded
from calima.functions.times import to_day
from calima.measures import DUST, NO2, PM2_5, PM10, Measure
from calima.operators.frames import union_by_name
from calima.operators.rollups import aggregate_daily_from_readings
from calima.operators.staging import (
    READING_KEY,
    deduplicate_readings,
    get_latest_day,
    filter_variables,
    parse_raw_rows,
)

REFRESHED_MEASURES = (PM2_5, PM10, NO2, DUST)


def newest(versions: DataFrame) -> DataFrame:
    """Return the latest version of each reading, keyed by all columns except ``value`` and ``fetched_at``."""
    keys = versions.drop("value", "fetched_at").columns
    latest_versions = versions.groupBy(*keys).agg(
        F.max(_version_struct()).alias("winner")
    )
    return latest_versions.select(*keys, "winner.*").select(versions.columns)


def build_initial_readings(raw: DataFrame) -> DataFrame:
    """Convert raw history to the schema that :func:`merge_readings` maintains, partitioned by day."""
    null_fetched_at = F.lit(None).cast("timestamp_ntz").alias("fetched_at")
    return deduplicate_readings(raw).select(
        *READING_KEY, "value", null_fetched_at, F.lit("kept").alias("origin"), "day"
    )


def merge_readings(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, which must have one row per reading. An older fetch never overwrites a newer one."""
    join_keys = [*READING_KEY, "day"]
    old = F.col("old")
    new = F.col("new")
    origin = F.col("origin")
    joined = target.select(*join_keys, _version_struct().alias("old"), "origin").join(
        updates.select(*join_keys, _version_struct().alias("new")), join_keys, "full"
    )
    is_first_update = new.isNotNull() & (origin == "kept")
    origin = (
        F.when(old.isNull(), "inserted")
        .when(is_first_update, "updated")
        .otherwise(origin)
    )
    merged = joined.withColumns({"winner": F.greatest(old, new), "origin": origin})
    return merged.select(
        *READING_KEY, "winner.value", "winner.fetched_at", "origin", "day"
    )


def aggregate_revised_days(
    readings: DataFrame, measures: Sequence[Measure] = REFRESHED_MEASURES
) -> DataFrame:
    """Aggregate merged readings into daily metrics. ``touched`` flags days with a reading from a later download."""
    has_updates = (F.count("fetched_at") > 0).alias("touched")
    return aggregate_daily_from_readings(
        readings, measures, further=[has_updates]
    ).drop("weekend")


def compute_forecast_errors(updates: DataFrame) -> DataFrame:
    """Compute forecast errors per city and variable by comparing same-day fetches with later fetches."""
    fetch_day = to_day("fetched_at")
    day = F.col("day")
    pairs = (
        parse_raw_rows(updates)
        .dropna(subset="value")
        .groupBy(*READING_KEY)
        .agg(
            F.max(F.when(fetch_day == day, _version_struct()))["value"].alias(
                "forecast"
            ),
            F.max(F.when(fetch_day > day, _version_struct()))["value"].alias("outcome"),
        )
        .dropna(subset=["forecast", "outcome"])
    )
    error = F.col("forecast") - F.col("outcome")
    return pairs.groupBy("city", "variable").agg(
        row_count().alias("pairs"),
        F.avg("forecast").alias("forecast_mean"),
        F.avg("outcome").alias("outcome_mean"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def find_pm10_changes(raw_air: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the city-days whose PM10 mean or exceedance flag changes after merging the updates.

    Old and new metrics are computed in a single pass over the readings, and each side excludes its own forecast day.
    """
    join_keys = [*READING_KEY, "day"]
    baseline = deduplicate_readings(filter_variables(raw_air, [PM10])).select(
        *join_keys, F.col("value").alias("old")
    )
    readings = baseline.join(
        newest(parse_raw_rows(filter_variables(updates, [PM10]))), join_keys, "full"
    ).withColumn(
        "new",
        F.when(F.col("fetched_at").isNull(), F.col("old")).otherwise(F.col("value")),
    )
    old_cutoff = get_latest_day(raw_air)
    cutoffs = {
        "old": old_cutoff,
        "new": union_by_name([old_cutoff, get_latest_day(updates)]).agg(F.max("day")),
    }
    daily = readings.groupBy("city", "day").agg(
        *[_metric_and_flag(side).alias(side) for side in cutoffs]
    )
    masked = daily.withColumns(
        {
            side: F.when(F.col("day") < cutoff.scalar(), F.col(side))
            for side, cutoff in cutoffs.items()
        }
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "withdrawn")
        .when(old["over"] != new["over"], "flipped")
        .otherwise("revised")
    )
    fields = [
        F.col(side)[field].alias(f"{side}_{field}")
        for field in ("pm10", "over")
        for side in cutoffs
    ]
    return masked.filter(~old.eqNullSafe(new)).select(
        "city", "day", *fields, change_kind.alias("change_kind")
    )


def _version_struct() -> Column:
    return F.struct("fetched_at", "value")


def _metric_and_flag(column: str) -> Column:
    metric = F.struct(
        rounded("mean", column).alias("pm10"),
        (exact("mean", column) > PM10.daily_limit).alias("over"),
    )
    return F.when(F.count(column) > 0, metric)
