"""Per-city time series jobs: rolling means, streaks, profiles and gap filling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from calima.measures import (
    AIR,
    AQI,
    DUST,
    NO2,
    OZONE,
    PARTICLES,
    PM10,
    POLLUTANTS,
    RAIN,
    TEMPERATURE,
    WIND,
    Measure,
)
from calima.operators import exposure, series
from calima.operators.rollups import aggregate_measured_days
from calima.operators.staging import get_historical_values, stage_air, stage_measured
from calima.sources.tables import Tables


def rolling_24h_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour particulate means to detect exceedances that span midnight."""
    return series.compute_rolling_means(
        stage_air(Tables(spark, data_dir)["raw_air"], PARTICLES)
    )


def ozone_8h_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily maximum 8-hour ozone mean, the standard health metric for ozone."""
    return series.compute_daily_max_rolling_mean(
        _load_hourly_air(spark, data_dir, [OZONE])
    )


def exceedance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's streaks of consecutive days above the PM10 limit."""
    return series.find_exceedance_streaks(
        aggregate_measured_days(Tables(spark, data_dir)["raw_air"], [PM10])
    )


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of up to three hours in the particulate series by linear interpolation."""
    return series.fill_short_gaps(
        get_historical_values(Tables(spark, data_dir)["raw_air"], PARTICLES)
    )


def asof_weather_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each PM10 reading to the latest temperature and wind, with a three-hour tolerance."""
    hourly = stage_measured(
        Tables(spark, data_dir).raw_by_source(), [PM10, TEMPERATURE, WIND]
    )
    aligned = series.forward_fill(hourly, {"temp_c": "temp_ts", "wind_kmh": "wind_ts"})
    return aligned.dropna(subset="pm10").select(
        "city", "ts", "pm10", "temp_c", "temp_ts", "wind_kmh", "wind_ts"
    )


def diurnal_no2_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's weekday and weekend NO2 by hour of day to show rush-hour peaks."""
    return exposure.diurnal_profile(_load_hourly_air(spark, data_dir, [NO2]))


def city_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 90th and 98th percentiles of each city's hourly pollutant values."""
    raw_air = Tables(spark, data_dir)["raw_air"]
    return exposure.percentiles(
        get_historical_values(raw_air, POLLUTANTS), total=raw_air.count()
    )


def aqi_band_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours per city and air quality index band."""
    return exposure.aqi_band_hours(_load_hourly_air(spark, data_dir, [AQI]))


def pollution_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each city's pollution by wind speed band and wet or dry hours."""
    raw = Tables(spark, data_dir).raw_by_source()
    return exposure.pollution_by_weather(
        stage_measured(raw, [PM10, DUST, NO2, WIND, RAIN])
    )


def _load_hourly_air(
    spark: SparkSession, data_dir: str, measures: Sequence[Measure]
) -> DataFrame:
    return stage_measured({AIR: Tables(spark, data_dir)["raw_air"]}, measures)
