"""Job wrappers that pin the date and focus city, so that results on the sample tables are deterministic."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from calima.plans import quality, reports

# The load date of the sample data, and the city requested by all of its networks.
LOAD_DATE = date(2024, 4, 10)
FOCUS_CITY = "Velthamora"


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all quality rules as of the load date."""
    return quality.quality_report(spark, data_dir, today=LOAD_DATE)


def network_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's rule results and publish decision as of the load date."""
    return quality.network_quality_gate(spark, data_dir, today=LOAD_DATE)


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of each city's readings as of the load date."""
    return quality.check_freshness(spark, data_dir, today=LOAD_DATE)


def headline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics, including NO2 for the sample's focus city."""
    return reports.headline_summary(spark, data_dir, focus_city=FOCUS_CITY)


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the quality gate in a scratch directory: publish with all rules as warnings, then with errors blocking."""
    return reports.publish_report(
        spark, data_dir, today=LOAD_DATE, focus_city=FOCUS_CITY, enforce=(False, True)
    )
