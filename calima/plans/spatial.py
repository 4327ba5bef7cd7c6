"""Jobs for spatial analysis across cities."""

from pyspark.sql import DataFrame, SparkSession

from calima.measures import AIR, DUST, PM10
from calima.operators import neighbours
from calima.operators.events import exceedance_events
from calima.operators.hotspots import find_hotspots
from calima.operators.interpolation import interpolate_grid
from calima.operators.rollups import aggregate_measured_days
from calima.operators.staging import stage_measured
from calima.operators.transport import estimate_transport_lags
from calima.sources.tables import Tables


def nearest_cities(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Find each city's nearest neighbours, for use as fallbacks and cross-checks for its readings."""
    return neighbours.nearest_cities(Tables(spark, data_dir)["cities"], count)


def local_pollution_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city-days with much higher PM10 than nearby cities, which suggests a local source or a faulty feed."""
    tables = Tables(spark, data_dir)
    return find_hotspots(
        aggregate_measured_days(tables["raw_air"], [PM10]), tables["cities"]
    )


def pm10_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the cities' daily PM10 onto a quarter-degree grid."""
    tables = Tables(spark, data_dir)
    return interpolate_grid(
        aggregate_measured_days(tables["raw_air"], [PM10]), tables["cities"]
    )


def exceedance_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the exceedance days of neighbouring cities into spatiotemporal pollution events."""
    tables = Tables(spark, data_dir)
    return exceedance_events(
        aggregate_measured_days(tables["raw_air"], [PM10]), tables["cities"]
    )


def dust_travel_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the dust transport lag between nearby cities, in hours."""
    tables = Tables(spark, data_dir)
    return estimate_transport_lags(
        stage_measured({AIR: tables["raw_air"]}, [DUST]), tables["cities"]
    )
