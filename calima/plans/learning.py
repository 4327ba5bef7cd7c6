"""Jobs that fit statistical models to the readings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from calima.learning import clustering, forecasting
from calima.learning.decomposition import fit_day_and_city_effects
from calima.learning.imputation import IMPUTATION_MEASURES, impute_pm2_5
from calima.learning.principal_components import principal_components
from calima.learning.weather_normalization import NORMALIZATION_MEASURES, normalize_no2
from calima.measures import AIR, DUST, NO2, PM10, POLLUTANTS
from calima.operators.rollups import aggregate_measured_days
from calima.operators.staging import stage_hourly, stage_measured
from calima.sources.tables import Tables


def pm10_next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a next-day PM10 model and return its predictions for the held-out last week."""
    return forecasting.forecast_pm10(_build_next_day_examples(Tables(spark, data_dir)))


def exceedance_next_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a next-day PM10 exceedance classifier and return probabilities for the held-out last week."""
    return forecasting.breach_probabilities(
        _build_next_day_examples(Tables(spark, data_dir))
    )


def pm2_5_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing PM2.5 values, and also predict every fifth day of the month to evaluate the model."""
    return impute_pm2_5(
        stage_measured(Tables(spark, data_dir).raw_by_source(), IMPUTATION_MEASURES)
    )


def no2_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities by the shape of their weekday NO2 profile to identify those with rush-hour peaks."""
    hourly = stage_measured({AIR: Tables(spark, data_dir)["raw_air"]}, [NO2])
    return clustering.cluster_profiles(clustering.weekday_profiles(hourly))


def pollutant_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on the daily pollutant means to separate dust and traffic factors."""
    measures = [
        replace(measure, daily_stat="mean", daily_name=None)
        for measure in (*POLLUTANTS, DUST)
    ]
    daily = aggregate_measured_days(Tables(spark, data_dir)["raw_air"], measures)
    return principal_components(
        daily, {measure.variable: measure.daily_column for measure in measures}
    )


def regional_local_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily PM10 into day and city effects, to compare cities with different date coverage."""
    return fit_day_and_city_effects(
        aggregate_measured_days(Tables(spark, data_dir)["raw_air"], [PM10])
    )


def weather_normalized_no2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's weather-normalized daily NO2 and its trend."""
    return normalize_no2(
        stage_measured(Tables(spark, data_dir).raw_by_source(), NORMALIZATION_MEASURES)
    )


def _build_next_day_examples(tables: Tables) -> DataFrame:
    return forecasting.build_next_day_examples(
        stage_hourly(tables.raw_by_source(), forecasting.FORECAST_MEASURES)
    )
