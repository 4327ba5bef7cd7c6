"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest

from calima.jobs import all_jobs
from calima.operators.staging import stage_hourly
from calima.sources.tables import Tables

JOBS = all_jobs()

LAZY_JOBS = [
    "validate_responses",
    "catalog_daily_rollup",
    "no2_weekday_weekend",
    "missing_hour_gaps",
    "stuck_value_runs",
    "map_points",
    "worst_cities_per_network",
    "network_dust_episodes",
    "rolling_24h_means",
    "asof_weather_alignment",
    "city_percentiles",
    "nearest_cities",
    "pm10_map_grid",
    "exceedance_flag_changes",
]


@pytest.fixture
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", [*LAZY_JOBS, "city_summary", "city_day_grid", "local_pollution_hotspots"]
)
def test_plan_has_no_cross_join_row_wise_udf_or_unpartitioned_window(
    spark, data_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, data_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]+ (ASC|DESC) NULLS)", plan
    )


def test_staging_aligns_sources_in_one_shuffle_after_partial_aggregation(
    spark, data_dir, plan_of
):
    plan = plan_of(stage_hourly(Tables(spark, data_dir).raw_by_source()))
    assert len(re.findall(r"hashpartitioning\(city", plan)) == 1
    assert "partial_max(pm10" in plan
    assert "SortMergeJoin" not in plan


def test_forecast_day_lookup_scans_only_timestamp_column(spark, data_dir, plan_of):
    plan = plan_of(JOBS["dust_episodes"](spark, data_dir))
    assert sorted(re.findall(r"ReadSchema: (.*)", plan)) == [
        "struct<city:string,ts:string,variable:string,value:double>",
        "struct<ts:string>",
    ]


def test_unused_variables_are_removed_by_predicate_pushdown_or_column_pruning(
    spark, data_dir, plan_of
):
    assert "PushedFilters: [In(variable, [dust,pm10])]" in plan_of(
        JOBS["dust_episodes"](spark, data_dir)
    )
    assert "ozone" not in plan_of(JOBS["no2_weekday_weekend"](spark, data_dir))


def test_worst_cities_per_network_applies_partial_top_n_before_shuffle(
    spark, data_dir, plan_of
):
    assert re.search(
        r"row_number\(\), 3, Partial",
        plan_of(JOBS["worst_cities_per_network"](spark, data_dir)),
    )
