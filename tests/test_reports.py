"""Tests for dust episodes, report datasets, and global row numbers and ranks."""

import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from calima.operators import reports
from calima.operators.episodes import episode_days, merge_episode_days
from calima.operators.ranking import with_row_number, with_rank
from calima.operators.rollups import aggregate_daily_air
from calima.operators.summaries import summarize_cities
from calima.plans.reports import headline_summary
from calima.runtime import create_local_df
from tests.building import (
    make_daily_series,
    day,
    make_cities,
    make_historical_air,
    collect_sorted_rows,
    write_tables,
)


def make_daily_dust(spark, pm10_by_city, dust_share):
    rows = []
    for city, levels in pm10_by_city.items():
        dust = [round(level * dust_share, 1) for level in levels]
        rows += make_daily_series(city, "pm10", levels) + make_daily_series(
            city, "dust", dust
        )
    return aggregate_daily_air(make_historical_air(spark, rows))


def test_episode_day_includes_worst_city_and_dust_share(spark):
    daily = make_daily_dust(
        spark, {"A": [60.0], "B": [80.0], "C": [80.0], "Clean": [0.0]}, dust_share=0.6
    )
    assert collect_sorted_rows(episode_days(daily)) == [(day(0), 3, 80.0, "B", 60.0)]


@pytest.mark.parametrize(
    ("cities", "dust_share"), [("AB", 0.6), ("ABC", 0.1), ("ABCDEFG", 0.3)]
)
def test_no_episode_when_city_count_or_dust_share_is_too_low(spark, cities, dust_share):
    daily = make_daily_dust(
        spark,
        {city: [50.0 + 10 * index] for index, city in enumerate(cities)},
        dust_share,
    )
    assert episode_days(daily).isEmpty()


def test_episodes_merge_across_gaps_of_at_most_one_day(spark):
    levels = [60.0 if offset in (0, 2, 5, 9) else 10.0 for offset in range(10)]
    daily = make_daily_dust(spark, dict.fromkeys("ABC", levels), dust_share=0.6)
    episode_ranges = merge_episode_days(episode_days(daily))
    assert collect_sorted_rows(episode_ranges) == [
        (day(0), day(2), 2),
        (day(5), day(5), 1),
        (day(9), day(9), 1),
    ]
    in_episode_df = reports.timeline(daily, episode_ranges).filter(
        "city = 'A' AND in_episode"
    )
    assert collect_sorted_rows(in_episode_df, "day") == [
        (day(offset),) for offset in (0, 1, 2, 5, 9)
    ]


def test_all_city_exceedance_is_counted_only_on_episode_days(spark):
    pm10_by_city = {
        "A": [60.0, 60.0],
        "B": [60.0, 60.0],
        "C": [60.0, 60.0],
        "D": [60.0, 10.0],
    }
    for dust_share, expected_totals in [(0.6, (2, 1)), (0.1, (0, 0))]:
        episodes = episode_days(make_daily_dust(spark, pm10_by_city, dust_share))
        assert collect_sorted_rows(
            reports.episode_totals(episodes, make_cities(spark, *pm10_by_city))
        ) == [expected_totals]


def test_city_day_grid_fills_missing_cells_only_for_days_reported_by_listed_cities(
    spark,
):
    rows = make_daily_series("Dirty", "pm10", [30.0, 0.0, 50.0])[
        ::2
    ] + make_daily_series("Clean", "pm10", [5.0])
    daily = aggregate_daily_air(
        make_historical_air(
            spark, rows + make_daily_series("Unlisted", "pm10", [1.0] * 4)
        )
    )
    assert collect_sorted_rows(
        reports.city_day_grid(
            daily, summarize_cities(daily, make_cities(spark, "Dirty", "Clean"))
        )
    ) == [
        ("Clean", day(0), 5.0, 5.0, 1),
        ("Clean", day(2), None, 5.0, 1),
        ("Dirty", day(0), 30.0, 40.0, 2),
        ("Dirty", day(2), 50.0, 40.0, 2),
    ]


def test_summary_is_single_nested_json_document_with_iso_dates_and_null_fields(
    spark, tmp_path
):
    air_rows = make_daily_series("A", "pm10", [50.0] + [10.0] * 8)
    data_dir = write_tables(
        spark,
        tmp_path / "data",
        {"raw_air": air_rows, "cities": [("A", None, None, None, 1)]},
    )
    headline_summary(spark, data_dir, str(tmp_path / "out"), focus_city="A")
    (document,) = [
        line
        for file in Path(tmp_path).glob("out/summary/*.json")
        for line in file.read_text().splitlines()
    ]
    assert json.loads(document) == {
        "first_day": "2026-01-05",
        "last_day": "2026-01-12",
        "days": 8,
        "cities": 1,
        "dust_episode_days": 0,
        "all_cities_over_who_days": 0,
        "worst_city": {
            "city": "A",
            "pct_days_pm10_over_who": 12.5,
            "worst_day": "2026-01-05",
            "worst_day_pm10": 50.0,
        },
        "focus_city": {"city": "A", "no2_weekday": None, "no2_weekend": None},
        "labels": {
            "worst_pct_label": "12%",
            "first_day_label": "05 Jan 2026",
            "last_day_label": "12 Jan 2026",
        },
    }


def test_row_numbers_and_ranks_are_correct_when_ties_span_partitions(
    spark, many_partitions
):
    rng = random.Random(1)
    rows = [
        (f"{i:05}", rng.choice([None, 1.5, 1.5, round(rng.random(), 2)]))
        for i in range(5000)
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    scores = [score for _, score in sorted_rows]
    df = create_local_df(spark, rows, "city string, score double").repartition(5)

    numbered_df = with_row_number(
        df, [F.col("score").desc_nulls_last(), F.col("city")], "position"
    )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 4
    assert collect_sorted_rows(numbered_df, "position", "city", "score") == [
        (n, *row) for n, row in enumerate(sorted_rows, start=1)
    ]
    assert collect_sorted_rows(with_rank(df, "score", "rank")) == [
        (*row, scores.index(row[1]) + 1) for row in rows
    ]
