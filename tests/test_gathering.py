"""Tests for splitting long-format tables into bounded partitions. Cities and edge-case values are synthetic."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from calima.jobs import all_jobs, load_cross_check_sql
from calima.operators import gathering
from calima.streaming.jobs import stream_air_weather_join
from calima.workflows import history
from tests.building import (
    timestamp_at,
    make_daily_series,
    day,
    collect_sorted_rows,
    make_series,
    table,
    write_tables,
)
from tests.comparing import assert_matches_sql
from tests.hostile import generate_adversarial_tables


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(gathering, "ROWS_PER_TASK", 200)


@pytest.fixture
def checked_as_large(spark, tmp_path, monkeypatch, capsys):
    """Provide a runner that checks a job against its SQL on multi-partition adversarial data and returns its plan."""
    tables = generate_adversarial_tables()
    data_dir = write_tables(spark, tmp_path / "data", tables)
    monkeypatch.setattr(gathering, "ROWS_PER_TASK", len(tables["raw_air"]) // 10)

    def run_and_verify(job_name: str) -> str:
        job = all_jobs()[job_name]
        result = job(spark, data_dir)
        result.explain()
        assert_matches_sql(result, load_cross_check_sql(job), data_dir)
        return capsys.readouterr().out

    return run_and_verify


def get_default_sized_shuffle_keys(plan: str) -> set[str]:
    """Return the keys of shuffles that use the session's default partition count regardless of input size."""
    return set(
        re.findall(
            r"(\w+)#",
            " ".join(
                re.findall(r"hashpartitioning\((.*)\), ENSURE_REQUIREMENTS", plan)
            ),
        )
    )


@pytest.mark.parametrize("cities", [100, 200])
def test_repartition_preserves_rows_and_scales_partition_count_with_input(
    spark, small_tasks, cities
):
    values = [None, float("nan"), float("inf"), -0.0, 0.1 + 0.2] * 2
    rows = [
        row
        for city in [None, "", *map(str, range(2, cities))]
        for row in make_series(city, "é", values)
    ] * 2
    repartitioned = gathering.repartition_by_keys(
        table(spark, "raw_air", rows), ["city"], len(rows), ["variable"]
    )
    assert sorted(map(repr, collect_sorted_rows(repartitioned))) == sorted(
        map(repr, rows)
    )
    assert repartitioned.rdd.getNumPartitions() == cities // 10
    assert (
        len(
            set(
                collect_sorted_rows(
                    repartitioned.select("city", F.spark_partition_id())
                )
            )
        )
        == cities
    )


def test_control_totals_count_timestamps_in_bounded_partitions(checked_as_large):
    assert get_default_sized_shuffle_keys(checked_as_large("csv_export_roundtrip")) == {
        "city",
        "variable",
    }


def test_large_day_is_written_and_merged_with_bounded_file_sizes(
    spark, warehouse, small_tasks
):
    def get_max_rows_per_file() -> int:
        return max(
            count
            for _, count in collect_sorted_rows(
                readings.read().groupBy(F.input_file_name()).count()
            )
        )

    rows = [
        row for city in range(400) for row in make_series(str(city), "pm10", [1.0, 2.0])
    ]
    readings = history.ReadingHistory(warehouse, buckets=1)
    readings.start_from(table(spark, "raw_air", rows))
    assert get_max_rows_per_file() <= gathering.ROWS_PER_TASK
    readings.merge(
        table(
            spark,
            "air_updates",
            [(*row[:3], 3.0, timestamp_at(9)) for row in rows[:600:2]],
        )
    )
    assert get_max_rows_per_file() <= gathering.ROWS_PER_TASK
    assert collect_sorted_rows(readings.read().groupBy("value").count()) == [
        (1.0, 100),
        (2.0, 400),
        (3.0, 300),
    ]


def test_upsert_matches_sql_on_large_input(checked_as_large):
    checked_as_large("upsert_readings")


def test_merge_with_retention_looks_up_only_stored_days(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        history, "TouchedGroups", lookup_spy := Mock(wraps=history.TouchedGroups)
    )
    rows = make_daily_series("A", "pm10", [1.0] * 4)
    readings = history.ReadingHistory(warehouse)
    readings.start_from(table(spark, "raw_air", rows[:2]))
    readings.merge(
        table(spark, "air_updates", [(*row, timestamp_at(99)) for row in rows[1:]]),
        keep_past_days=2,
    )
    assert collect_sorted_rows(lookup_spy.call_args.args[0]) == [("A", day(1))]
    assert collect_sorted_rows(readings.read(), "day", "origin") == [
        (day(1), "updated"),
        *[(day(n), "inserted") for n in (2, 3)],
    ]


def test_rolling_window_expiry_matches_sql_on_large_input(checked_as_large):
    checked_as_large("rolling_window_expiry")


def test_catalog_rollup_shuffles_only_daily_aggregates_after_repartition(
    checked_as_large,
):
    plan = checked_as_large("catalog_daily_rollup")
    assert (
        len(
            re.findall(
                r"hashpartitioning\(day#\d+, slice#\d+L, \d+\), REPARTITION_BY_NUM",
                plan,
            )
        )
        == 2
    )
    assert not re.search(r"hashpartitioning\(.*city#\d+, ts#", plan)


def test_catalog_rollup_runs_final_aggregation_in_bounded_partitions(checked_as_large):
    assert "city" not in get_default_sized_shuffle_keys(
        checked_as_large("catalog_daily_rollup")
    )


def test_streaming_join_splits_large_day_into_bounded_partitions(
    spark, tmp_path, small_tasks
):
    def make_readings(variable: str) -> list[tuple]:
        return [
            row
            for city in range(400)
            for row in make_series(str(city), variable, [1.0, 2.0])
        ]

    data_dir = write_tables(
        spark,
        tmp_path,
        {
            "raw_air": make_readings("pm10"),
            "raw_weather": make_readings("precipitation"),
        },
    )
    hourly = stream_air_weather_join(spark, data_dir)
    assert collect_sorted_rows(hourly.groupBy("pm10", "rain_mm").count()) == [
        (1.0, 1.0, 400),
        (2.0, 2.0, 400),
    ]
    assert (
        max(
            count
            for _, count in collect_sorted_rows(
                hourly.groupBy(F.input_file_name()).count()
            )
        )
        <= gathering.ROWS_PER_TASK
    )


@pytest.mark.parametrize("name", ["stream_air_weather_join", "stream_daily_rollup"])
def test_streaming_job_matches_sql_on_large_batches(checked_as_large, name):
    checked_as_large(name)


def test_percentiles_process_hourly_rows_and_histograms_in_bounded_partitions(
    checked_as_large,
):
    plan = checked_as_large("city_percentiles")
    assert plan.count("REPARTITION_BY_NUM") == 2
    assert "city" not in get_default_sized_shuffle_keys(plan)
