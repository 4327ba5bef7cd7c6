"""End-to-end refresh tests covering consecutive runs, invalid downloads and crash recovery."""

import json
from dataclasses import replace
from datetime import datetime
from itertools import chain
from pathlib import Path
from unittest.mock import Mock

import pytest

from calima import cli
from calima.measures import MEASURES
from calima.plans.quality import check_freshness
from calima.plans.reports import publish_report
from calima.sources.releases import ReleaseStore
from calima.sources.warehouse import Warehouse
from calima.workflows.publishing import NetworkReports, NotPublishedError
from calima.workflows.refresh import Archive, Refresh
from calima.workflows.salvage import publish_valid_subset
from tests.building import (
    timestamp_at,
    make_response_body,
    day,
    make_cities,
    make_historical_air,
    collect_sorted_rows,
    make_series,
    table,
    write_tables,
)


def make_download(run_id, network_id, pm10_by_city, first_day=0):
    """Build rows of the three archive tables for a run covering two past days and the forecast day."""
    air = [
        {"pm10": level, "pm2_5": level * 0.4, "dust": level * 0.6}
        for level in pm10_by_city.values()
    ]
    weather = [{"temperature_2m": 25}] * len(air)
    return (
        [(run_id, network_id, timestamp_at(24 * (first_day + 2)))],
        [
            (run_id, pos, city, None, None, None)
            for pos, city in enumerate(pm10_by_city)
        ],
        [
            (run_id, "air", make_response_body(air, 72, 24 * first_day)),
            (run_id, "weather", make_response_body(weather, 72, 24 * first_day)),
        ],
    )


def make_refresh(spark, warehouse, *downloads, **settings):
    table_names = ("fetch_runs", "run_cities", "responses")
    tables = [
        table(spark, name, chain(*parts))
        for name, *parts in zip(table_names, *downloads, strict=True)
    ]
    return Refresh(
        Archive(*tables),
        Warehouse(spark, warehouse.root.path),
        focus_city="A",
        **settings,
    )


def snapshot_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_each_network_retains_latest_valid_run_across_refreshes(spark, warehouse):
    first_refresh = make_refresh(
        spark,
        warehouse,
        make_download(1, 10, {"A": 60, "B": 70, "C": 80}, first_day=1),
        make_download(2, 20, {"A": 10, "Old": 20}, first_day=1),
        make_download(3, 30, {"Newer": 10}, first_day=1),
    )
    first_refresh.run()
    first_refresh.signal_failures(strict=True)
    assert collect_sorted_rows(first_refresh.outcomes())[0] == (
        1,
        10,
        "published",
        864,
        144,
        6,
        2,
        2,
        0,
        0,
        "A",
    )
    published_mtimes = snapshot_mtimes(warehouse.location("published").path)

    second_refresh = make_refresh(
        spark,
        warehouse,
        make_download(4, 10, {"A": -5}, first_day=2),
        make_download(5, 20, {"A": 10, "New": 30}, first_day=2),
        make_download(6, 30, {"Older": 10}, first_day=0),
        make_download(7, 40, {None: 10}),
    )
    second_refresh.run()
    assert collect_sorted_rows(
        second_refresh.reports.read("city_summary"),
        "network_id",
        "run_id",
        "pm2_5_rank",
        "city",
    ) == [
        (10, 1, 1, "C"),
        (10, 1, 2, "B"),
        (10, 1, 3, "A"),
        (20, 5, 1, "New"),
        (20, 5, 2, "A"),
        (30, 3, 1, "Newer"),
    ]
    assert (
        published_mtimes.items()
        <= snapshot_mtimes(warehouse.location("published").path).items()
    )
    assert collect_sorted_rows(
        second_refresh.reports.releases.current()
        .read("map_points")
        .select("run_id")
        .distinct()
    ) == [(5,), (6,)]
    assert collect_sorted_rows(
        second_refresh.failure_reasons(), "run_id", "source", "reason"
    ) == [
        (4, None, "plausible_range"),
        (7, "air", "bad_city_list"),
        (7, "weather", "bad_city_list"),
    ]
    with pytest.raises(NotPublishedError, match="1 blocked, 1 rejected"):
        second_refresh.signal_failures(strict=True)
    assert collect_sorted_rows(
        second_refresh.reports.read("summary"),
        "network_id",
        "started_at",
        "worst_city.city",
    ) == [
        (10, timestamp_at(72), "A"),
        (20, timestamp_at(96), "A"),
        (30, timestamp_at(72), "Newer"),
    ]
    assert collect_sorted_rows(
        second_refresh.models.read("daily").select("run_id").distinct()
    ) == [(run_id,) for run_id in range(1, 7)]


def test_small_tables_skip_shuffles_and_produce_identical_reports(
    spark, warehouse, monkeypatch
):
    downloads = [
        make_download(1, 10, {"A": 60, "B": 70, "C": 80}),
        make_download(2, 20, {"A": 9}),
        make_download(3, 30, {"A": -5}),
    ]
    datasets = [
        "pm10_timeline",
        "city_day_grid",
        "exceedance_league",
        "no2_contrast_table",
        "map_points",
        "summary",
    ]
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()

    def run_refresh(subdir):
        refresh = make_refresh(spark, warehouse.folder(subdir), *downloads)
        jobs_before = scheduler.numTotalJobs()
        refresh.run()
        job_count = scheduler.numTotalJobs() - jobs_before
        return job_count, [
            collect_sorted_rows(df)
            for df in (refresh.outcomes(), *map(refresh.reports.read, datasets))
        ]

    unshuffled_job_count, unshuffled_results = run_refresh("unshuffled")
    monkeypatch.setattr("calima.operators.frames.MAX_UNSHUFFLED_BYTES", -1)
    shuffled_job_count, shuffled_results = run_refresh("shuffled")
    assert unshuffled_results == shuffled_results
    assert unshuffled_job_count < shuffled_job_count


def test_refresh_processes_only_new_or_changed_runs_and_enforces_custom_bounds(
    spark, warehouse
):
    measures = [
        replace(m, max_valid=40.0) if m.variable == "dust" else m for m in MEASURES
    ]
    unchanged_download = make_download(1, 10, {"A": 60})
    make_refresh(
        spark,
        warehouse,
        unchanged_download,
        make_download(2, 20, {"A": 60}),
        measures=measures,
    ).run()
    model_mtimes = snapshot_mtimes(warehouse.location("models").path)
    second_refresh = make_refresh(
        spark,
        warehouse,
        unchanged_download,
        make_download(2, 20, {"A": 70}),
        make_download(3, 30, {"A": 5}),
        measures=measures,
    )
    assert collect_sorted_rows(second_refresh.run().read("run_outcomes"), "run_id") == [
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(second_refresh.outcomes(), "run_id", "status") == [
        (1, "published"),
        (2, "blocked"),
        (3, "published"),
    ]
    assert collect_sorted_rows(
        second_refresh.read("city_summary"), "run_id", "pm10_avg"
    ) == [(1, 60.0), (2, 70.0), (3, 5.0)]
    assert (
        model_mtimes.items()
        <= snapshot_mtimes(warehouse.location("models").path).items()
    )


def test_report_publish_is_atomic_and_resumes_after_crash(
    spark, warehouse, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("made-up crash")

    def new_refresh():
        return make_refresh(spark, warehouse, make_download(1, 10, {"A": 60}))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(Warehouse, "replace_json", simulate_crash)
        new_refresh().run()
    with pytest.raises(FileNotFoundError):
        new_refresh().reports.read("pm10_timeline")
    model_mtimes = snapshot_mtimes(f"{warehouse.root.path}/models/releases")

    new_refresh().run()
    assert collect_sorted_rows(
        new_refresh().reports.read("pm10_timeline"), "day", "pm10"
    ) == [(day(0), 60.0), (day(1), 60.0)]
    assert (
        model_mtimes
        and snapshot_mtimes(f"{warehouse.root.path}/models/releases") == model_mtimes
    )

    warehouse_mtimes = snapshot_mtimes(warehouse.root.path)
    new_refresh().run()
    assert snapshot_mtimes(warehouse.root.path) == warehouse_mtimes


@pytest.mark.parametrize(
    ("today", "second_attempt"), [(2, (0, True, 2)), (9, (1, False, 1))]
)
def test_blocked_publish_keeps_previous_report_visible(
    spark, tmp_path, today, second_attempt
):
    tables = {
        "cities": [("A", None, None, None, 1)],
        "raw_air": make_series("A", "pm2_5", [5.0] * 47 + [None, 5.0]),
        "raw_weather": make_series("A", "precipitation", [0.0]),
    }
    data_dir = write_tables(spark, tmp_path / "data", tables)
    attempts = publish_report(
        spark, data_dir, str(tmp_path / "out"), day(today), enforce=(False, True)
    )
    assert collect_sorted_rows(
        attempts,
        "attempt",
        "failed_errors",
        "published",
        "visible_attempt",
        "timeline_rows",
    ) == [
        (1, 0, True, 1, 2),
        (2, *second_attempt, 2),
    ]
    assert (
        len(list(tmp_path.glob("out/published/releases/release_*")))
        == second_attempt[-1]
    )


def test_old_data_is_stale_and_fails_quality_gate_by_default(spark, tmp_path):
    data_dir = write_tables(
        spark,
        tmp_path / "data",
        {"raw_air": make_series("A", "pm2_5", [5.0] * 25, start=-24 * 1000)},
    )
    assert collect_sorted_rows(check_freshness(spark, data_dir), "stale") == [(True,)]
    assert collect_sorted_rows(
        publish_report(spark, data_dir), "published", "visible_attempt"
    ) == [(False, None)]


def test_each_hourly_row_is_retained_or_quarantined_with_reason(spark, warehouse):
    rows = make_series("A", "pm2_5", [-1.0, None] + [10.0] * 9) + make_series(
        "Patchy", "pm2_5", [3000.0, None] + [10.0] * 8
    )
    publish_valid_subset(
        warehouse,
        make_historical_air(spark, [*rows, ("A", "?", "pm10", 1.0)]),
        make_cities(spark, "A", "Patchy"),
    )
    published = ReleaseStore(warehouse.folder("published")).current()
    models = warehouse.folder("models")
    assert collect_sorted_rows(
        published.read("city_summary"), "city", "kept_hours", "quarantined_hours"
    ) == [("A", 10, 1)]
    assert collect_sorted_rows(
        models.read("quarantined_hours").groupBy("city", "reason").count()
    ) == [
        ("A", "implausible_value", 1),
        ("Patchy", "implausible_value", 1),
        ("Patchy", "incomplete_city", 9),
    ]
    assert collect_sorted_rows(models.read("quarantine"), "ts", "reason") == [
        ("?", "unreadable_ts")
    ]


def test_cli_refresh_resumes_publishes_per_network_and_fails_on_stale_download(
    spark, tmp_path, monkeypatch
):
    _, _, responses = make_download(1, 1, {"A": 60, "B": 20})
    for _, source, body in responses:
        (tmp_path / f"{source}.json").write_text(body)
    (tmp_path / "cities.json").write_text(
        json.dumps([{"city": "A", "lat": 1.5}, {"city": "B"}], indent=2)
    )
    file_args = [
        f"--{name}={tmp_path}/{name}.json" for name in ("air", "weather", "cities")
    ]
    command = ["refresh", f"--out={tmp_path}/out", *file_args]
    mock_datetime = Mock(wraps=datetime)
    monkeypatch.setattr("calima.plans.refresh.datetime", mock_datetime)

    mock_datetime.now.return_value = timestamp_at(48)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(
            Warehouse, "replace_json", Mock(side_effect=OSError("made-up crash"))
        )
        cli.main(command)
    mock_datetime.now.return_value = timestamp_at(480)
    assert cli.main(command) == 0
    assert len(list(tmp_path.glob("out/models/releases/release_*"))) == 1
    assert cli.main(command) == 1
    assert (
        cli.main([*command, f"--started-at={timestamp_at(49)}", "--network-id=2"]) == 0
    )
    summaries = NetworkReports(Warehouse(spark, f"{tmp_path}/out/published")).read(
        "summary"
    )
    assert collect_sorted_rows(
        summaries, "network_id", "started_at", "worst_city.city"
    ) == [(1, timestamp_at(48), "A"), (2, timestamp_at(49), "A")]


def test_cli_run_writes_result_and_enforces_quality_gate(spark, tmp_path):
    data_dir = write_tables(
        spark, tmp_path / "data", {"raw_air": make_series("A", "pm2_5", [5.0] * 25)}
    )
    options = [f"--data={data_dir}", f"--out={tmp_path}/out", f"--today={day(2)}"]
    assert cli.main(["run", "check_freshness", *options]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/results/check_freshness")
    ) == [("A", day(0), 2, False, False)]
    assert cli.main(["run", "publish_report", *options]) == 1
    assert ReleaseStore(Warehouse(spark, f"{tmp_path}/out/published")).current() is None
