"""Publish the valid subset when some data fails validation, instead of blocking the whole report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calima.measures import AIR, POLLUTANTS
from calima.operators import checks
from calima.operators.frames import union_by_name
from calima.operators.rollups import aggregate_daily_metrics
from calima.operators.summaries import city_summary
from calima.runtime import concurrently
from calima.sources.releases import ReleaseStore
from calima.sources.warehouse import Warehouse
from calima.workflows.modelling import store_hourly


def publish_valid_subset(
    warehouse: Warehouse, raw_air: DataFrame, cities: DataFrame
) -> DataFrame:
    """Quarantine out-of-range hours, then cities that are left incomplete, and publish a ranking of the rest."""
    models = warehouse.folder("models")
    releases = ReleaseStore(warehouse.folder("published"))
    hourly = store_hourly(models, {AIR: raw_air}, POLLUTANTS)
    incomplete_cities = models.replace(
        "incomplete_cities",
        _find_incomplete_cities(hourly.filter(~checks.is_out_of_range())),
    )
    reason = F.when(checks.is_out_of_range(), "implausible_value").when(
        ~F.col("passed"), "incomplete_city"
    )
    checked_hours = hourly.join(incomplete_cities, "city", "left").select(
        *hourly.columns, reason.alias("reason")
    )
    is_valid = F.col("reason").isNull()
    valid_hours = checked_hours.filter(is_valid)
    summary, _, _ = concurrently(
        warehouse.spark,
        [
            lambda: city_summary(
                aggregate_daily_metrics(valid_hours, POLLUTANTS), cities
            ),
            lambda: models.replace(
                "quarantined_hours", checked_hours.filter(~is_valid)
            ),
            lambda: _require_valid_hours(valid_hours),
        ],
    )
    hour_counts = checked_hours.groupBy("city").agg(
        F.count_if(is_valid).alias("kept_hours"),
        F.count_if(~is_valid).alias("quarantined_hours"),
    )
    release_name = releases.new_name()
    published = releases.tables(release_name).replace(
        "city_summary", hour_counts.join(summary.drop("note"), "city")
    )
    releases.commit(release_name)
    return published


def _find_incomplete_cities(hourly: DataFrame) -> DataFrame:
    return checks.compute_completeness(hourly).filter(~F.col("passed"))


def _require_valid_hours(hourly: DataFrame) -> None:
    violation = (
        union_by_name(
            [checks.find_out_of_range_hours(hourly), _find_incomplete_cities(hourly)]
        )
        .select("city")
        .first()
    )
    if violation is not None:
        raise ValueError(
            f"the hours kept for {violation.city!r} still break the range or the completeness rule"
        )
