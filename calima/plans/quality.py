"""Data quality jobs: the quality gate, its individual rules and additional monitors.

Freshness is checked against the current date unless ``today`` overrides it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from calima.measures import AIR, MEASURES, NO2, PARTICLES, PM2_5, PM10, POLLUTANTS
from calima.operators import checks, gate, profiling, series, staging
from calima.operators.frames import union_sources
from calima.operators.rollups import aggregate_daily_air, aggregate_daily_metrics
from calima.runtime import checkpoint, checkpoint_to_parquet
from calima.sources.tables import Tables
from calima.sources.warehouse import Warehouse


def quality_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    today: date | None = None,
    rules: Sequence[gate.QualityRule] = gate.RULES,
) -> DataFrame:
    """Evaluate every quality rule on the raw, hourly and daily data, and write the results."""
    results = gate.rule_results(
        _build_rule_inputs(Tables(spark, data_dir), today, rules), rules
    )
    return Warehouse(spark, out_dir).replace("rule_results", results)


def network_quality_gate(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    rules: Sequence[gate.QualityRule] = gate.RULES,
) -> DataFrame:
    """Evaluate the rules per network, so that one failing network doesn't block the others."""
    rule_inputs = _build_rule_inputs(
        Tables(spark, data_dir), today, rules
    ).per_network()
    results = checkpoint(gate.rule_results(rule_inputs, rules).drop("position"))
    decisions = gate.compute_publish_decisions(
        results, rule_inputs.daily, rule_inputs.by
    )
    return results.join(decisions.select("network_id", "may_publish"), "network_id")


def check_city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source's city count against the city list, and count missing and unknown cities."""
    tables = Tables(spark, data_dir)
    raw = tables.raw_by_source()
    cities = tables["cities"]
    return union_sources(
        {source: checks.city_coverage(df, cities) for source, df in raw.items()}
    )


def check_duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings and flag those with conflicting values."""
    raw = Tables(spark, data_dir).raw_by_source()
    return union_sources(
        {
            source: checks.find_duplicate_readings(df, source)
            for source, df in raw.items()
        }
    )


def check_plausible_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with a physically implausible pollutant value."""
    hourly = staging.stage_measured(
        {AIR: Tables(spark, data_dir)["raw_air"]}, POLLUTANTS
    )
    return checks.find_out_of_range_hours(hourly).drop("day")


def check_pm2_5_above_pm10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours where PM2.5, a subset of PM10, exceeds PM10 by more than the rounding tolerance."""
    hourly = staging.stage_measured(
        {AIR: Tables(spark, data_dir)["raw_air"]}, PARTICLES
    )
    return checks.find_part_exceeding_total(hourly).drop("day")


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each city's hours with a PM2.5 value, and check that it is at least 90%."""
    return checks.compute_completeness(
        staging.stage_air(Tables(spark, data_dir)["raw_air"], [PM2_5])
    )


def check_freshness(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Return the age of each city's latest historical day, with city- and table-level staleness flags."""
    return checks.check_city_freshness(
        Tables(spark, data_dir)["raw_air"], today or date.today()
    )


def check_full_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city-days that don't have exactly 24 PM2.5 values."""
    return checks.find_partial_days(
        checkpoint(
            aggregate_daily_air(Tables(spark, data_dir)["raw_air"]).select(
                "city", "day", "hours"
            )
        )
    )


def missing_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each city's PM2.5 series, including missing rows, which the completeness check can't detect."""
    raw_air = Tables(spark, data_dir)["raw_air"]
    return series.missing_hour_gaps(
        staging.stage_air(raw_air, [PM2_5]), staging.get_historical_date_range(raw_air)
    )


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck feeds: six or more consecutive hours with the same pollutant value."""
    return series.find_stuck_runs(
        staging.get_historical_values(
            Tables(spark, data_dir)["raw_air"], [PM2_5, PM10, NO2]
        )
    )


def identical_series_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities with identical PM10 series. They share a model grid cell and are not independent observations."""
    return profiling.find_identical_series(
        staging.stage_measured({AIR: Tables(spark, data_dir)["raw_air"]}, [PM10])
    )


def variable_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw variables against the catalog to detect new, misspelled and missing ones."""
    tables = Tables(spark, data_dir)
    return profiling.variable_profile(
        union_sources(tables.raw_by_source()), tables["variable_catalog"]
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quantiles of each raw variable for drift detection."""
    return profiling.monthly_quantiles(
        union_sources(Tables(spark, data_dir).raw_by_source())
    )


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of cities and readings per day, and of cities per trailing week."""
    return profiling.daily_coverage(Tables(spark, data_dir)["raw_air"])


def approx_heavy_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: cities overrepresented in the raw air table because of repeated requests."""
    return profiling.find_heavy_hitter_cities(Tables(spark, data_dir)["raw_air"])


def _build_rule_inputs(
    tables: Tables, today: date, rules: Sequence[gate.QualityRule]
) -> gate.Evidence:
    """Build the rule inputs. Built-in rules read only pollutant columns, so the rest are staged only for custom rules."""
    raw = tables.raw_by_source()
    sources, measures = (
        ({AIR: raw[AIR]}, POLLUTANTS)
        if set(rules) <= set(gate.RULES)
        else (raw, MEASURES)
    )
    hourly = checkpoint_to_parquet(staging.stage_hourly(sources, measures))
    return gate.Evidence.on(
        today,
        tables["cities"],
        raw,
        hourly,
        checkpoint(aggregate_daily_metrics(hourly, measures)),
        measures,
    )
