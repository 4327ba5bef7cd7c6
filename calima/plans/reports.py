"""Jobs that compute the report's datasets and publish them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.measures import PM10
from calima.operators import gate, reports, summaries
from calima.operators.episodes import episode_days, merge_episode_days
from calima.operators.frames import merge_by_scope, union_by_name
from calima.operators.rollups import aggregate_daily_air, aggregate_measured_days
from calima.runtime import checkpoint, create_local_df
from calima.sources.releases import ReleaseStore
from calima.sources.tables import Tables
from calima.sources.warehouse import Warehouse
from calima.workflows.modelling import store_models
from calima.workflows.publishing import NotPublishedError, publish_if_gate_passes
from calima.workflows.salvage import publish_valid_subset

_ATTEMPT_SCHEMA = (
    "attempt int, failed_errors bigint, failed_warnings bigint, published boolean"
)
_PUBLISHED_STATE_SCHEMA = (
    "visible_attempt int, timeline_rows bigint, grid_rows bigint, league_rows bigint"
)


def pm10_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the timeline dataset: daily PM10 per city, with the limit and the dust-episode bands."""
    raw_air = Tables(spark, data_dir)["raw_air"]
    daily = checkpoint(
        aggregate_daily_air(raw_air).select(
            "city", "day", "pm10", "dust", "pm10_over_who"
        )
    )
    return reports.timeline(daily, merge_episode_days(episode_days(daily)))


def city_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the heatmap dataset: a dense city-by-day PM10 grid, from the least to the most polluted city."""
    tables = Tables(spark, data_dir)
    daily = checkpoint(aggregate_daily_air(tables["raw_air"]))
    return reports.city_day_grid(
        daily, summaries.summarize_cities(daily, tables["cities"])
    )


def exceedance_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by how often they exceed the daily limits."""
    return reports.exceedance_league(_build_city_summary(Tables(spark, data_dir)))


def no2_contrast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the traffic chart dataset: weekday and weekend NO2 per city, in chart order."""
    return reports.weekday_weekend_table(
        summaries.weekend_contrast(
            aggregate_daily_air(Tables(spark, data_dir)["raw_air"])
        )
    )


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map dataset: each city's coordinates, note and mean PM10."""
    tables = Tables(spark, data_dir)
    return reports.map_points(_build_city_summary(tables), tables["cities"])


def worst_cities_per_network(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the cities in each network that exceed the PM10 limit most often."""
    tables = Tables(spark, data_dir)
    group_cols = ["network_id"]
    worst_cities = summaries.rank_worst_cities(
        _build_city_summary(tables).join(
            tables["cities"].select("city", *group_cols), "city"
        ),
        count,
        group_cols,
    )
    return worst_cities.select(*group_cols, "position", *summaries.WORST_CITY_COLUMNS)


def monthly_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly PM10 per city, with subtotals per network and month and a grand total."""
    tables = Tables(spark, data_dir)
    return summaries.compute_monthly_subtotals(
        aggregate_measured_days(tables["raw_air"], [PM10]), tables["cities"]
    )


def headline_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    focus_city: str | None = None,
) -> DataFrame:
    """Write the headline metrics as a nested JSON summary, then read them back and flatten them."""
    tables = Tables(spark, data_dir)
    daily = checkpoint(aggregate_daily_air(tables["raw_air"]))
    cities = tables["cities"]
    city_summary = summaries.summarize_cities(daily, cities)
    no2_contrast = summaries.weekend_contrast(daily)
    headline = reports.headline(
        daily, city_summary, no2_contrast, episode_days(daily), cities, focus_city
    )
    return reports.flatten_headline(
        Warehouse(spark, out_dir).replace_json("summary", headline)
    )


def publish_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    today: date | None = None,
    focus_city: str | None = None,
    enforce: Sequence[bool] = (True,),
    strict: bool = False,
) -> DataFrame:
    """Publish the report for the full history if the quality gate passes.

    Makes one attempt per entry of ``enforce``; ``False`` downgrades all rules to warnings, for testing. Returns each
    attempt's gate decision and the resulting published state. With ``strict``, a blocked attempt raises instead.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    models = warehouse.folder("models")
    releases = ReleaseStore(warehouse.folder("published"))
    raw = tables.raw_by_source()
    cities = tables["cities"]
    stored = store_models(models, raw, cities)
    rule_inputs = gate.Evidence.on(
        today, cities, raw, stored["stg_hourly"], stored["daily"]
    )
    results = models.replace("rule_results", gate.rule_results(rule_inputs))
    attempts = []
    for attempt, enforced in enumerate(enforce, start=1):
        severity = F.col("severity") if enforced else F.lit(gate.WARN)
        attempt_results = results.withColumns(
            {"severity": severity, "attempt": F.lit(attempt)}
        )
        decision = publish_if_gate_passes(
            releases, stored | {"rule_results": attempt_results}, focus_city
        )
        if strict and not decision.may_publish:
            raise NotPublishedError(
                f"the report is blocked; see {models.location('rule_results').path}"
            )
        outcome = (
            attempt,
            decision.failed_errors,
            decision.failed_warnings,
            decision.may_publish,
        )
        attempts.append(
            merge_by_scope(
                [
                    create_local_df(spark, [outcome], _ATTEMPT_SCHEMA),
                    _read_published_state(spark, releases.current()),
                ]
            )
        )
    return union_by_name(attempts)


def quarantine_and_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine implausible hours and incomplete cities, and publish a city ranking from the remaining data."""
    tables = Tables(spark, data_dir)
    return publish_valid_subset(
        Warehouse(spark, out_dir), tables["raw_air"], tables["cities"]
    )


def _build_city_summary(tables: Tables) -> DataFrame:
    return summaries.summarize_cities(
        aggregate_daily_air(tables["raw_air"]), tables["cities"]
    )


def _read_published_state(spark: SparkSession, report: Warehouse | None) -> DataFrame:
    if report is None:
        return create_local_df(spark, [], _PUBLISHED_STATE_SCHEMA)
    datasets = {
        "timeline_rows": "pm10_timeline",
        "grid_rows": "city_day_grid",
        "league_rows": "exceedance_league",
    }
    row_counts = [
        report.read(dataset).agg(row_count().alias(name))
        for name, dataset in datasets.items()
    ]
    return merge_by_scope(
        [
            report.read("rule_results").agg(F.max("attempt").alias("visible_attempt")),
            *row_counts,
        ]
    )
