"""Jobs that detect dust episodes and estimate the contribution of dust to particulate pollution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calima.measures import DUST, PM10
from calima.operators import episodes, exposure
from calima.operators.rollups import aggregate_measured_days
from calima.runtime import checkpoint
from calima.sources.tables import Tables


def dust_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which dust caused PM10 exceedances in several cities at once."""
    return episodes.episode_days(_load_daily_dust(spark, data_dir)).orderBy("day")


def episode_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge episode days into date ranges, allowing gaps of one day."""
    return episodes.merge_episode_days(dust_episodes(spark, data_dir))


def network_dust_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute episode ranges per network to detect regional events that the overall mean hides."""
    by = ["network_id"]
    daily = _load_daily_dust(spark, data_dir).join(
        Tables(spark, data_dir)["cities"].select("city", *by), "city"
    )
    peak_metrics = [
        F.max("cities_over_who").alias("peak_cities"),
        F.max("max_pm10").alias("max_pm10"),
    ]
    return episodes.merge_episode_days(
        episodes.episode_days(daily, by), by, figures=peak_metrics
    )


def episode_city_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each episode's impact on each city relative to that city's non-episode baseline."""
    daily = checkpoint(_load_daily_dust(spark, data_dir))
    return episodes.city_impact(
        daily, episodes.merge_episode_days(episodes.episode_days(daily))
    )


def dust_attributed_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each city's PM10 exceedance days into those attributable to dust and those that would occur without it."""
    return episodes.dust_attribution(_load_daily_dust(spark, data_dir))


def dust_pm10_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between daily PM10 and dust across all city-days."""
    return exposure.overall_correlation(_load_daily_dust(spark, data_dir))


def pm10_dust_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of PM10 on dust per city, giving its dust-free background and sensitivity to dust."""
    return exposure.city_regressions(_load_daily_dust(spark, data_dir))


def _load_daily_dust(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_measured_days(Tables(spark, data_dir)["raw_air"], [PM10, DUST])
