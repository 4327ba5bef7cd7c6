"""Incremental tests for live tables: revisions, late-arriving rows, and batch replay after a failure."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from calima.jobs import load_cross_check_sql, discover_jobs
from calima.runtime import concurrently
from calima.sources.partitioned import PartitionedTable
from calima.sources.tables import SCHEMAS
from calima.streaming import ingest, jobs, live, tables
from tests.building import (
    timestamp_at,
    make_response_body,
    day,
    make_cities,
    collect_sorted_rows,
    make_series,
    table,
    timestamp_str_at,
    write_tables,
)
from tests.comparing import assert_matches_sql


class Inbox:
    def __init__(self, spark, folder, table_name):
        self._spark = spark
        self._name = table_name
        self._path = folder / table_name
        self._path.mkdir()

    def stream(self):
        return self._spark.readStream.schema(SCHEMAS[self._name]).parquet(
            str(self._path)
        )

    def deliver(self, rows, live_table):
        table(self._spark, self._name, rows).coalesce(1).write.parquet(
            str(self._path), "append"
        )
        live_table.catch_up()
        return live_table.read()


def read_stored_table(warehouse, table_name, schema_ddl):
    return PartitionedTable(
        warehouse, table_name, StructType.fromDDL(schema_ddl)
    ).read()


@pytest.fixture
def updates(spark, tmp_path):
    return Inbox(spark, tmp_path, "air_updates")


@pytest.fixture
def crash_once_after_writing(monkeypatch):
    """Return a callable that injects a failure after the next table commit, so that Spark replays the batch."""
    original_commit = PartitionedTable.commit

    def commit_then_fail(self, *args):
        original_commit(self, *args)
        monkeypatch.undo()
        raise OSError("made-up crash")

    return lambda: monkeypatch.setattr(PartitionedTable, "commit", commit_then_fail)


def test_daily_particulates_apply_revisions_and_ignore_stale_updates(
    updates, warehouse, monkeypatch
):
    monkeypatch.setattr(live, "COMPACT_EVERY", 2)
    daily = tables.build_daily_particulates(updates.stream(), warehouse)
    updates.deliver(
        [
            ("A", timestamp_str_at(0), "pm10", 100.0, timestamp_at(5)),
            ("A", timestamp_str_at(1), "pm10", 20.0, timestamp_at(5)),
        ],
        daily,
    )
    updates.deliver(
        [
            ("A", timestamp_str_at(0), "pm10", 10.0, timestamp_at(30)),
            ("A", timestamp_str_at(24), "ozone", None, timestamp_at(30)),
        ],
        daily,
    )
    assert (
        read_stored_table(warehouse, "daily_particles_log", "city string").count() == 3
    )
    final_df = updates.deliver(
        [("A", timestamp_str_at(0), "pm10", 999.0, timestamp_at(6))], daily
    )
    assert collect_sorted_rows(final_df, "day", "pm10", "provisional") == [
        (day(0), 15.0, False),
        (day(1), None, True),
    ]


def test_revision_retracts_only_alert_of_day(spark, updates, warehouse):
    alerts = tables.build_dust_alerts(
        updates.stream(), make_cities(spark, "A", "B", "C"), warehouse
    )
    high_dust_rows = [
        (city, timestamp_str_at(0), variable, 60.0, timestamp_at(1))
        for city in "ABC"
        for variable in ("pm10", "dust")
    ]
    assert collect_sorted_rows(updates.deliver(high_dust_rows, alerts)) == [
        (1, day(0), 3, 1.0, 60.0)
    ]
    assert updates.deliver(
        [("B", timestamp_str_at(0), "pm10", None, timestamp_at(25))], alerts
    ).isEmpty()


def test_reading_appears_in_four_sliding_windows_until_retracted(updates, warehouse):
    windows = tables.build_sliding_pm10(updates.stream(), warehouse)
    result_df = updates.deliver(
        [("A", timestamp_str_at(6), "pm10", 50.0, timestamp_at(7))], windows
    )
    assert collect_sorted_rows(result_df, "window_start") == [
        (timestamp_at(hour),) for hour in (-12, -6, 0, 6)
    ]
    assert updates.deliver(
        [("A", timestamp_str_at(6), "pm10", float("nan"), timestamp_at(8))], windows
    ).isEmpty()


def test_late_reading_merges_sessions_across_midnight(spark, tmp_path, warehouse):
    air = Inbox(spark, tmp_path, "raw_air")
    sessions = tables.build_high_pm10_sessions(air.stream(), warehouse)
    assert (
        air.deliver(
            make_series("A", "pm10", [50.0, 45.0, 70.0], start=20, step=3), sessions
        ).count()
        == 2
    )
    late_rows = make_series("A", "pm10", [60.0, 46.0], start=20, step=3)
    assert collect_sorted_rows(air.deliver(late_rows, sessions)) == [
        ("A", timestamp_at(20), timestamp_at(26), 3, 70.0)
    ]


def test_air_and_weather_join_regardless_of_arrival_order(spark, tmp_path, warehouse):
    air = Inbox(spark, tmp_path, "raw_air")
    weather = Inbox(spark, tmp_path, "raw_weather")
    aligned = tables.build_aligned_hours(air.stream(), weather.stream(), warehouse)
    assert weather.deliver(make_series("A", "wind_speed_10m", [5.0]), aligned).isEmpty()
    intermediate_df = air.deliver(make_series("A", "pm10", [1.0, 2.0]) * 2, aligned)
    assert collect_sorted_rows(intermediate_df, "pm10", "wind_kmh") == [
        (1.0, 5.0),
        (2.0, None),
    ]
    final_df = weather.deliver(make_series("A", "wind_speed_10m", [4.0, 6.0]), aligned)
    assert collect_sorted_rows(final_df, "pm10", "wind_kmh") == [(1.0, 5.0), (2.0, 6.0)]


def test_current_conditions_ignore_forecasts_and_revisions_to_earlier_hours(
    updates, warehouse
):
    current = tables.build_current_conditions(updates.stream(), warehouse)
    updates.deliver(
        [
            ("A", timestamp_str_at(5), "pm10", 1.0, timestamp_at(5)),
            ("B", timestamp_str_at(5), "pm10", 1.0, timestamp_at(5)),
        ],
        current,
    )
    next_batch = [
        (city, timestamp_str_at(hour), "pm10", 4.0, timestamp_at(8))
        for city, hour in [("A", 9), ("A", 4), ("B", 6)]
    ]
    assert collect_sorted_rows(
        updates.deliver(next_batch, current), "city", "value"
    ) == [("A", 1.0), ("B", 4.0)]


def test_feed_counters_are_idempotent_on_batch_replay(
    spark, updates, warehouse, crash_once_after_writing
):
    counters = tables.build_feed_counters(
        updates.stream(), table(spark, "variable_catalog", []), warehouse
    )
    updates.deliver([("A", "?", "pm10", None, timestamp_at(100))], counters)
    crash_once_after_writing()
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        updates.deliver(
            [("A", timestamp_str_at(0), "pm10", -1.0, timestamp_at(100))], counters
        )
    counters.catch_up()
    assert collect_sorted_rows(counters.read()) == [(day(4), "pm10", 2, 1, 1, 0, 1)]


def test_daily_particulates_are_idempotent_on_batch_replay(
    updates, warehouse, crash_once_after_writing
):
    daily = tables.build_daily_particulates(updates.stream(), warehouse)
    updates.deliver(
        [(city, timestamp_str_at(0), "pm2_5", 1.0, timestamp_at(5)) for city in "AB"],
        daily,
    )
    crash_once_after_writing()
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        updates.deliver(
            [("A", timestamp_str_at(1), "pm2_5", 2.0, timestamp_at(5))], daily
        )
    daily.catch_up()
    assert collect_sorted_rows(daily.read(), "city", "hours", "pm2_5") == [
        ("A", 2, 1.5),
        ("B", 1, 1.0),
    ]


def test_response_ingestion_is_idempotent_on_batch_replay(
    spark, tmp_path, warehouse, crash_once_after_writing
):
    responses = Inbox(spark, tmp_path, "responses")
    run_cities_df = table(spark, "run_cities", [(1, 0, "A", None, None, None)])
    readings = ingest.ingest_long_readings(responses.stream(), run_cities_df, warehouse)
    crash_once_after_writing()
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        responses.deliver(
            [
                (1, "air", make_response_body([{"pm10": [1, 2]}], hours=2)),
                (1, "weather", "[]"),
            ],
            readings,
        )
    readings.catch_up()
    assert collect_sorted_rows(readings.read(), "city", "value") == [
        ("A", 1.0),
        ("A", 2.0),
    ]
    rejected_df = read_stored_table(
        warehouse, "refused_responses", "source string, reason string, body string"
    )
    assert collect_sorted_rows(rejected_df, "source", "reason", "body") == [
        ("weather", "wrong_count", "[]")
    ]


def test_all_jobs_process_new_data_incrementally(spark, tmp_path):
    def make_inputs(cities, hours):
        air_rows = [
            row
            for city in cities
            for variable in ("pm10", "dust")
            for row in make_series(city, variable, [60.0] * hours)
        ]
        return {
            "cities": [(city, None, None, None, 1) for city in cities],
            "raw_air": air_rows,
            "raw_weather": [
                row
                for city in cities
                for row in make_series(city, "precipitation", [1.0] * hours)
            ],
            "air_updates": [(*row, timestamp_at(30)) for row in air_rows] * hours,
            "run_cities": [
                (run_id, 0, city, None, None, None)
                for run_id, city in enumerate(cities)
            ],
            "responses": [
                (run_id, "air", make_response_body([{"pm10": 1}], hours=1))
                for run_id in range(len(cities))
            ],
        }

    def assert_job_matches_sql(name, job):
        assert_matches_sql(
            job(spark, data_dir, str(tmp_path / name)),
            load_cross_check_sql(job),
            data_dir,
        )

    data_dir = str(tmp_path / "data")
    for input_tables in make_inputs("AB", 1), make_inputs("ABC", 2), None:
        if input_tables:
            write_tables(spark, tmp_path / "data", input_tables)
        concurrently(
            spark,
            [
                partial(assert_job_matches_sql, name, job)
                for name, job in discover_jobs(jobs).items()
            ],
        )


def test_appended_file_is_counted_once_even_with_duplicate_rows(spark, tmp_path):
    table(spark, "variable_catalog", []).write.parquet(
        f"{tmp_path}/variable_catalog.parquet"
    )
    for file_count in 1, 2:
        updates_df = table(
            spark,
            "air_updates",
            [("A", timestamp_str_at(0), "pm10", 1.0, timestamp_at(1))],
        )
        updates_df.write.parquet(f"{tmp_path}/air_updates.parquet", "append")
        assert collect_sorted_rows(
            jobs.stream_quality_counters(spark, str(tmp_path), f"{tmp_path}/out"),
            "row_count",
        ) == [(file_count,)]
