"""Tests for table storage: upserts, retention and crash recovery."""

import random
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.types import StructType

from calima.operators.frames import broadcast_if_small
from calima.operators.touched import TouchedGroups
from calima.operators.versions import build_version_history
from calima.plans.models import stage_hourly
from calima.runtime import checkpoint, get_shared_dir, create_local_df
from calima.sources.partitioned import PartitionedTable
from calima.sources.warehouse import Warehouse
from calima.workflows.history import DailyHistory, ReadingHistory, merge_city_dimension
from tests.building import (
    timestamp_at,
    make_daily_series,
    day,
    collect_sorted_rows,
    table,
    timestamp_str_at,
    write_tables,
)

SCHEMA = StructType().add("name", "string").add("day", "date")


def make_updates(spark, *rows):
    """Build a DataFrame of PM10 updates from ``(city, hour, value, fetch_hour)`` tuples."""
    return table(
        spark,
        "air_updates",
        [
            (city, timestamp_str_at(hour), "pm10", value, timestamp_at(fetch_hour))
            for city, hour, value, fetch_hour in rows
        ],
    )


def list_partition_files(history, partition=""):
    return {file for file in history.read().inputFiles() if partition in file}


@pytest.mark.parametrize("order", [(0, 1), (1, 0), (1, 0, 1, 0)])
def test_merge_keeps_latest_fetch_regardless_of_arrival_order(spark, warehouse, order):
    batches = [
        make_updates(spark, ("A", 24, 50.0, 100), ("A", 48, 50.0, 100)),
        make_updates(
            spark, ("A", 24, None, 200), ("A", 48, 3.0, 200), ("A", 48, 4.0, 200)
        ),
    ]
    ReadingHistory(warehouse).start_from(
        table(spark, "raw_air", make_daily_series("A", "pm10", [1.0, 2.0]))
    )
    unaffected_files = list_partition_files(ReadingHistory(warehouse), f"day={day(0)}")
    for index in order:
        ReadingHistory(warehouse).merge(batches[index])
    assert collect_sorted_rows(
        ReadingHistory(warehouse).read(), "ts", "value", "fetched_at", "origin"
    ) == [
        (timestamp_at(0), 1.0, None, "kept"),
        (timestamp_at(24), None, timestamp_at(200), "updated"),
        (timestamp_at(48), 4.0, timestamp_at(200), "inserted"),
    ]
    assert (
        unaffected_files
        and list_partition_files(ReadingHistory(warehouse), f"day={day(0)}")
        == unaffected_files
    )


@pytest.mark.parametrize("max_fetches_per_task", [10, 10_000])
def test_version_history_is_unchanged_when_hot_key_is_split_into_blocks(
    spark, many_partitions, max_fetches_per_task
):
    rng = random.Random(3)
    random_values = rng.choices([None, 1.0, 1.0, 2.0], k=500)
    values_by_city = {
        "A": [1.0, 1.0],
        "Hot": random_values + [None] * 500 + random_values + [7.0] * 400,
        "Z": [None, 2.0, None],
    }
    expected = []
    for city, values in values_by_city.items():
        version_starts = [
            hour
            for hour, value in enumerate(values)
            if hour == 0 or value != values[hour - 1]
        ]
        for version, (start, end) in enumerate(
            pairwise([*version_starts, None]), start=1
        ):
            expected.append(
                (
                    city,
                    timestamp_at(0),
                    "pm10",
                    version,
                    values[start],
                    timestamp_at(start),
                    end and timestamp_at(end),
                )
            )
    rows = [
        (city, 0, value, hour)
        for city, values in values_by_city.items()
        for hour, value in enumerate(values)
    ]
    assert (
        collect_sorted_rows(
            build_version_history(
                make_updates(spark, *rows, *rows), max_fetches_per_task
            )
        )
        == expected
    )


def test_expired_partitions_are_deleted_and_not_restored_by_late_updates(
    spark, warehouse
):
    history = ReadingHistory(warehouse)
    history.start_from(
        table(spark, "raw_air", make_daily_series("A", "pm10", [1.0] * 3))
    )
    history.merge(make_updates(spark, ("A", 72, 1.0, 72)), keep_past_days=2)
    history.merge(
        make_updates(spark, ("A", 1, 9.0, 99), ("A", -24, 9.0, 99)), keep_past_days=2
    )
    assert collect_sorted_rows(history.read(), "day") == [
        (day(1),),
        (day(2),),
        (day(3),),
    ]
    all_files_df = spark.read.parquet(
        warehouse.location("readings").path, recursiveFileLookup=True
    )
    assert collect_sorted_rows(all_files_df, "ts") == [
        (timestamp_at(24),),
        (timestamp_at(48),),
        (timestamp_at(72),),
    ]


def test_correction_rewrites_only_affected_bucket_once(spark, warehouse):
    rows = [
        row
        for city in range(40)
        for row in make_daily_series(str(city), "pm10", [1.0, 2.0])
    ]
    ReadingHistory(warehouse, buckets=6).start_from(table(spark, "raw_air", rows))
    history = ReadingHistory(warehouse)
    files_before = list_partition_files(history)
    history.merge(make_updates(spark, ("7", 0, 9.0, 50)))
    assert (len(files_before), len(files_before - list_partition_files(history))) == (
        12,
        1,
    )
    assert len(list(Path(warehouse.root.path).rglob("bucket=*"))) == 13
    assert collect_sorted_rows(history.read().groupBy("value").count()) == [
        (1.0, 39),
        (2.0, 40),
        (9.0, 1),
    ]


def test_daily_refresh_adds_previous_forecast_day_and_skips_unaffected_partitions(
    spark, warehouse
):
    rows = make_daily_series("A", "pm10", [1.0, 2.0, 3.0]) + make_daily_series(
        "B", "pm10", [4.0, 5.0, 6.0]
    )
    raw_df = table(spark, "raw_air", rows)
    first_batch = make_updates(spark, ("A", 72, 7.0, 72))
    second_batch = make_updates(spark, ("A", 25, 4.0, 96), ("B", 96, 1.0, 96))
    history = DailyHistory(warehouse)
    history.start_from(raw_df)
    unaffected_files = list_partition_files(history, f"day={day(0)}")
    history.refresh(raw_df, first_batch)
    for _ in range(2):
        history.refresh(raw_df, first_batch.union(second_batch), arrived=second_batch)
    assert collect_sorted_rows(history.read(), "city", "day", "pm10", "touched") == [
        ("A", day(0), 1.0, False),
        ("A", day(1), 3.0, True),
        ("A", day(2), 3.0, False),
        ("A", day(3), 7.0, True),
        *[("B", day(offset), 4.0 + offset, False) for offset in range(3)],
    ]
    assert (
        unaffected_files
        and list_partition_files(history, f"day={day(0)}") == unaffected_files
    )


def test_failed_rewrite_leaves_table_unchanged_and_succeeds_on_retry(
    spark, warehouse, monkeypatch
):
    def rewrite_partitions(target):
        target.rewrite(
            [day(0), day(1)],
            target.read([day(0)]).union(
                create_local_df(spark, [("new", day(0))], SCHEMA)
            ),
        )

    original_table = PartitionedTable(warehouse, "things", SCHEMA)
    original_table.replace(
        create_local_df(spark, [("kept", day(0)), ("gone", day(1))], SCHEMA)
    )
    monkeypatch.setattr(
        original_table, "commit", Mock(side_effect=OSError("made-up crash"))
    )
    with pytest.raises(OSError, match="made-up"):
        rewrite_partitions(original_table)
    reopened_table = PartitionedTable(warehouse, "things", SCHEMA)
    assert collect_sorted_rows(reopened_table.read()) == [
        ("gone", day(1)),
        ("kept", day(0)),
    ]
    assert len(reopened_table.unused_versions()) == 1
    rewrite_partitions(reopened_table)
    assert collect_sorted_rows(original_table.read()) == [
        ("kept", day(0)),
        ("new", day(0)),
    ]


@pytest.mark.parametrize("max_bytes", [1000, 40, 0])
def test_touched_groups_match_exact_keys_regardless_of_broadcast_threshold(
    spark, max_bytes
):
    rows = [(name, day(offset)) for name in "abc" for offset in range(3)]
    keys = [("a", day(0)), ("a", day(1)), ("b", day(1))]
    touched_groups = TouchedGroups(
        create_local_df(spark, keys, SCHEMA), max_bytes=max_bytes
    )
    stored_df = create_local_df(spark, rows, SCHEMA)
    assert collect_sorted_rows(touched_groups.inside(stored_df)) == keys
    assert collect_sorted_rows(touched_groups.outside(stored_df)) == [
        row for row in rows if row not in keys
    ]


@pytest.mark.parametrize("days", [0, 2])
def test_hourly_table_can_be_partitioned_by_day(spark, tmp_path, days):
    data_dir = write_tables(
        spark,
        tmp_path / "data",
        {"raw_air": make_daily_series("A", "pm10", [1.0] * (days + 1))},
    )
    hourly = stage_hourly(spark, data_dir, str(tmp_path / "out"), partition_by=["day"])
    assert hourly.columns[:3] == ["city", "ts", "day"]
    assert len(list(tmp_path.glob("out/stg_hourly/day=*"))) == days
    stored_df = Warehouse(spark, str(tmp_path / "out")).read("stg_hourly")
    assert collect_sorted_rows(stored_df, "day", "pm10") == [
        (day(offset), 1.0) for offset in range(days)
    ]


def test_city_dimension_merge_is_idempotent_and_rejects_duplicate_keys(
    spark, warehouse
):
    warehouse.replace(
        "cities",
        table(spark, "cities", [("A", 1.0, 1.0, "old", 1), ("B", None, None, None, 1)]),
    )
    updates_df = table(
        spark,
        "cities",
        [
            ("A", 1.0, 1.0, None, 2),
            ("B", None, None, None, 2),
            ("C", 3.0, 3.0, None, 2),
        ],
    )
    merged_df = merge_city_dimension(warehouse, updates_df)
    assert collect_sorted_rows(merged_df, "city", "note", "network_id", "action") == [
        ("A", None, 1, "updated"),
        ("B", None, 1, "unchanged"),
        ("C", None, 2, "inserted"),
    ]
    rows_before = collect_sorted_rows(warehouse.read("cities"))
    assert (
        collect_sorted_rows(merge_city_dimension(warehouse, updates_df), "action")
        == [("unchanged",)] * 3
    )
    with pytest.raises(ValueError, match="unique"):
        merge_city_dimension(warehouse, updates_df.union(updates_df))
    assert collect_sorted_rows(warehouse.read("cities")) == rows_before


@pytest.mark.parametrize("name", ["", "..", "a/b", "/"])
def test_table_name_validation_prevents_path_traversal(spark, warehouse, name):
    with pytest.raises(ValueError, match="table name"):
        warehouse.replace(name, spark.range(1))


def test_warehouse_rejects_directory_with_unmanaged_contents(spark, tmp_path):
    (tmp_path / "daily").mkdir()
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path))


def test_warehouse_defaults_to_unique_path_under_checkpoint_dir(spark):
    first_path = Warehouse(spark).root.path
    second_path = Warehouse(spark).root.path
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(100_000, "BroadcastHashJoin"), (1_000, "SortMergeJoin")]
)
def test_join_side_is_broadcast_only_within_size_threshold(
    spark, capsys, max_bytes, join
):
    right_df = broadcast_if_small(checkpoint(spark.range(1000)), max_bytes)
    spark.range(5000).join(right_df, "id", "left_semi").explain()
    assert join in capsys.readouterr().out
