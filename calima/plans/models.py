"""Jobs that build the model tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.operators import rollups, staging, summaries
from calima.operators.frames import Keys, union_by_name
from calima.sources.tables import Tables
from calima.sources.warehouse import Warehouse
from calima.workflows.modelling import MODEL_TABLES, Model, store_hourly, store_models


def stage_hourly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    partition_by: Keys = (),
) -> DataFrame:
    """Write air and weather readings as a wide table with one row per city and hour, excluding the forecast day."""
    return store_hourly(
        Warehouse(spark, out_dir),
        Tables(spark, data_dir).raw_by_source(),
        partition_by=partition_by,
    )


def daily_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each city's daily metrics with exceedance and weekend flags."""
    hourly = staging.stage_hourly(Tables(spark, data_dir).raw_by_source())
    return Warehouse(spark, out_dir).replace(
        "daily", rollups.aggregate_daily_metrics(hourly)
    )


def catalog_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long-format daily metrics for the variables in the catalog."""
    tables = Tables(spark, data_dir)
    raw = tables.raw_by_source()
    catalog = tables["variable_catalog"]
    is_historical = F.col("day") < staging.get_latest_day(tables["raw_air"]).scalar()
    # Each source has its own partition count, so a union before the rollup would add a shuffle.
    sources = [
        staging.deduplicate_sources({source: df}, keep_slice=True)
        for source, df in raw.items()
    ]
    return union_by_name(
        rollups.aggregate_catalog_metrics(
            readings.filter(is_historical), catalog, within=["slice"]
        )
        for readings in sources
    )


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listed city over the whole period, ranked by PM2.5 in descending order."""
    tables = Tables(spark, data_dir)
    return summaries.city_summary(
        rollups.aggregate_daily_air(tables["raw_air"]), tables["cities"]
    )


def no2_weekday_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's weekday and weekend NO2 as an indicator of traffic."""
    return summaries.weekend_contrast(
        rollups.aggregate_daily_air(Tables(spark, data_dir)["raw_air"])
    )


def build_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    further_models: Mapping[str, Model] | None = None,
    partition_by: Keys = ("day",),
) -> DataFrame:
    """Rebuild and write all model tables, and return summary statistics for each stored table."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    raw = tables.raw_by_source()
    cities = tables["cities"]
    stored = store_models(
        warehouse, raw, cities, further_models=further_models, partition_by=partition_by
    )
    return union_by_name(
        _describe(name, stored[name])
        for name in (*MODEL_TABLES, *(further_models or ()))
    )


def _describe(name: str, table: DataFrame) -> DataFrame:
    agg_exprs = [F.lit(name).alias("table_name"), row_count().alias("row_count")]
    if "city" in table.columns:
        agg_exprs.append(F.count_distinct("city").alias("city_count"))
    if "day" in table.columns:
        agg_exprs += [F.min("day").alias("first_day"), F.max("day").alias("last_day")]
    return table.agg(*agg_exprs)
