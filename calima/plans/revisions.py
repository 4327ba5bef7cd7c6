"""Jobs that merge updates into the stored history and report the resulting changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calima.operators import revisions
from calima.operators.city_lists import get_latest_listings
from calima.operators.frames import merge_by_scope, union_by_name
from calima.operators.staging import get_reported_days, filter_invalid_ts_rows
from calima.operators.versions import build_version_history
from calima.runtime import checkpoint, concurrently
from calima.sources.tables import Tables
from calima.sources.warehouse import Warehouse
from calima.workflows import history


def upsert_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int = history.NUM_BUCKETS,
) -> DataFrame:
    """Write the air history and upsert the updates, keeping the most recently fetched version of each reading."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    raw_air = tables["raw_air"]
    updates = tables["air_updates"]
    readings = history.ReadingHistory(warehouse, buckets)
    quarantine = filter_invalid_ts_rows(union_by_name([raw_air, updates]))
    concurrently(
        spark,
        [
            lambda: readings.start_from(raw_air),
            lambda: warehouse.replace("quarantine", quarantine),
        ],
    )
    readings.merge(updates)
    return readings.read().drop("day")


def rolling_window_expiry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    past_days: int = history.PAST_DAYS,
    buckets: int = history.NUM_BUCKETS,
) -> DataFrame:
    """Merge the updates, expire days outside the retention window, and return daily row counts before and after."""
    tables = Tables(spark, data_dir)
    readings = history.ReadingHistory(Warehouse(spark, out_dir), buckets)
    readings.start_from(tables["raw_air"])
    counts_before = checkpoint(
        readings.read().groupBy("day").count().toDF("day", "rows_before")
    )
    readings.merge(tables["air_updates"], past_days)
    counts_after = readings.read().groupBy("day").count().toDF("day", "rows_after")
    daily_counts = checkpoint(
        merge_by_scope(
            [
                counts_before,
                counts_after,
                get_reported_days(tables["air_updates"]).distinct(),
            ],
            ["day"],
        ).fillna(0)
    )
    age_days = F.datediff(daily_counts.agg(F.max("day")).scalar(), "day")
    state = (
        F.when(age_days == 0, "forecast")
        .when(age_days > past_days, "expired")
        .otherwise("kept")
    )
    return daily_counts.select("day", state.alias("state"), "rows_before", "rows_after")


def incremental_daily_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the daily table, then recompute only the city-days that have updates or are no longer forecast days."""
    tables = Tables(spark, data_dir)
    daily = history.DailyHistory(Warehouse(spark, out_dir))
    daily.start_from(tables["raw_air"])
    daily.refresh(tables["raw_air"], tables["air_updates"])
    return daily.read()


def merge_city_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the requested cities into the city dimension, inserting new cities and updating changed attributes."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.replace("cities", tables["cities"])
    return history.merge_city_dimension(
        warehouse, get_latest_listings(tables["fetch_runs"], tables["run_cities"])
    )


def reading_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each reading with its validity interval (SCD Type 2) for point-in-time queries."""
    versions = build_version_history(Tables(spark, data_dir)["air_updates"])
    return Warehouse(spark, out_dir).replace("reading_versions", versions)


def exceedance_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily PM10 values and exceedance flags that the updates add, revise, flip or remove."""
    tables = Tables(spark, data_dir)
    return revisions.find_pm10_changes(tables["raw_air"], tables["air_updates"])


def forecast_day_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the excluded forecast day against the values from later downloads."""
    return revisions.compute_forecast_errors(Tables(spark, data_dir)["air_updates"])
