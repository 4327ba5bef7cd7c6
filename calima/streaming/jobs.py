"""Jobs that run each live table over the stored input and return its final state.

The input arrives out of order in several deliveries, and the stream is stopped and resumed between them. Rerunning a
job with the same output directory processes only newly added rows. Each row is joined with the cities, city lists and
catalog as of the time it is processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calima.functions.times import to_day
from calima.sources.tables import Tables
from calima.sources.warehouse import Warehouse
from calima.streaming import ingest, tables
from calima.streaming.replay import Feed, replay
from calima.workflows.history import NUM_BUCKETS


def stream_response_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and flatten responses as they arrive, and return totals for the loaded readings."""
    inputs = Tables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    feed = Feed(inputs["responses"], F.col("run_id"), warehouse.folder("response_feed"))
    return ingest.compute_delivery_totals(
        replay(
            ingest.ingest_long_readings(feed.stream(), inputs["run_cities"], warehouse),
            feed,
        )
    )


def stream_latest_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain each city's current conditions from the update feed."""
    warehouse = Warehouse(spark, out_dir)
    feed = _create_update_feed(data_dir, warehouse)
    return replay(
        tables.build_current_conditions(feed.stream(), warehouse, buckets), feed
    )


def stream_quality_counters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the update feed's invalid and late rows per download day and variable."""
    warehouse = Warehouse(spark, out_dir)
    feed = _create_update_feed(data_dir, warehouse)
    return replay(
        tables.build_feed_counters(
            feed.stream(), Tables(spark, data_dir)["variable_catalog"], warehouse
        ),
        feed,
    )


def stream_daily_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily particulate aggregates as readings arrive and are revised."""
    warehouse = Warehouse(spark, out_dir)
    feed = _create_update_feed(data_dir, warehouse)
    return replay(tables.build_daily_particulates(feed.stream(), warehouse), feed)


def stream_sliding_pm10(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute PM10 means over 24-hour windows sliding every six hours, to alert before the calendar day ends."""
    warehouse = Warehouse(spark, out_dir)
    feed = _create_update_feed(data_dir, warehouse)
    return replay(tables.build_sliding_pm10(feed.stream(), warehouse), feed)


def stream_dust_episodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raise and retract each network's dust alerts as forecasts and revisions arrive."""
    warehouse = Warehouse(spark, out_dir)
    feed = _create_update_feed(data_dir, warehouse)
    return replay(
        tables.build_dust_alerts(
            feed.stream(), Tables(spark, data_dir)["cities"], warehouse
        ),
        feed,
    )


def stream_air_weather_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the air and weather streams on city and hour. For each day, the two sides arrive in different deliveries."""
    warehouse = Warehouse(spark, out_dir)
    air = _create_history_feed(data_dir, warehouse, "raw_air")
    weather = _create_history_feed(data_dir, warehouse, "raw_weather", 1)
    return replay(
        tables.build_aligned_hours(air.stream(), weather.stream(), warehouse),
        air,
        weather,
    )


def stream_high_pm10_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group each city's high-PM10 hours into alert sessions."""
    warehouse = Warehouse(spark, out_dir)
    feed = _create_history_feed(data_dir, warehouse, "raw_air")
    return replay(tables.build_high_pm10_sessions(feed.stream(), warehouse), feed)


def _create_update_feed(data_dir: str, warehouse: Warehouse) -> Feed:
    """Create a feed that assigns updates to deliveries by download day."""
    updates = Tables(warehouse.spark, data_dir)["air_updates"]
    return Feed(
        updates, F.unix_date(to_day("fetched_at")), warehouse.folder("update_feed")
    )


def _create_history_feed(
    data_dir: str, warehouse: Warehouse, table: str, delivery_offset: int = 0
) -> Feed:
    """Create a feed that assigns historical rows to deliveries by date hash, since they have no arrival time."""
    delivery_key = (
        F.crc32(F.substring(F.coalesce("ts", F.lit("")), 1, 10)) + delivery_offset
    )
    return Feed(
        Tables(warehouse.spark, data_dir)[table],
        delivery_key,
        warehouse.folder(f"{table}_feed"),
    )
