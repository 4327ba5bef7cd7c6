import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from calima.functions.aggregates import arg_max, correlation, count_true
from calima.functions.decimals import exact, finite_or_null, rounded
from calima.functions.geo import distance_km, make_point
from calima.functions.times import (
    to_epoch_hours,
    from_epoch_hours,
    is_weekend,
    parse_ts,
)
from calima.runtime import create_local_df
from tests.building import day, collect_sorted_rows
from tests.hostile import INVALID_TIMESTAMPS


def parse_timestamp_strictly(text: str | None) -> datetime | None:
    if text is None or not re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:\d\d)?", text, re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def generate_mutated_timestamps(count: int) -> set[str]:
    """Generate synthetic timestamp strings by randomly replacing, deleting or inserting a few characters."""
    rng, timestamps = random.Random(3), set()
    while len(timestamps) < count:
        chars = list(
            rng.choice(["2124-02-29T02:30", "2123-11-30 23:59:59", "2124-1-9T1:2:3"])
        )
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randrange(2)] = rng.choice(
                ["", *"0123456789-:T Z+.\t٣", "UTC"]
            )
        timestamps.add("".join(chars))
    return timestamps


def test_parse_ts_accepts_exactly_the_documented_formats(spark):
    candidates = [
        *generate_mutated_timestamps(40_000),
        *INVALID_TIMESTAMPS,
        "0000-01-01T00:00",
        "0001-01-01T00:00",
    ]
    df = create_local_df(spark, [(text,) for text in candidates], "text string")
    parsed = df.select("text", parse_ts("text")).collect()
    assert [
        (text, ts) for text, ts in parsed if ts != parse_timestamp_strictly(text)
    ] == []


def test_epoch_hours_round_trip_across_dst_gap(spark):
    df = create_local_df(
        spark, [(f"2024-03-10T0{hour}:30",) for hour in (1, 2, 3)], "text string"
    )
    hours = collect_sorted_rows(
        df.select(from_epoch_hours(to_epoch_hours(parse_ts("text"))))
    )
    assert hours == [(datetime(2024, 3, 10, hour),) for hour in (1, 2, 3)]


def test_is_weekend_matches_saturday_and_sunday(spark):
    friday_to_monday = create_local_df(
        spark, [(day(offset),) for offset in range(4, 8)], "day date"
    )
    assert collect_sorted_rows(friday_to_monday.filter(is_weekend("day"))) == [
        (day(5),),
        (day(6),),
    ]


def test_finite_or_null_keeps_only_finite_values(spark):
    values = [float("nan"), float("inf"), float("-inf"), None, -1.7e308, 0.0]
    df = create_local_df(spark, [(value,) for value in values], "value double")
    assert collect_sorted_rows(
        df.select(finite_or_null("value").alias("value")).dropna()
    ) == [(-1.7e308,), (0.0,)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_aggregates_match_decimal_arithmetic_regardless_of_row_order(spark, partitions):
    rng = random.Random(5)
    groups = [
        [Decimal(rng.randrange(-2000, 9000)) / 20 for _ in range(rng.randrange(1, 5))]
        for _ in range(3000)
    ]
    rows = [(key, float(value)) for key, group in enumerate(groups) for value in group]
    df = create_local_df(spark, rows, "key int, v double")
    aggregates = (
        df.repartition(partitions)
        .groupBy("key")
        .agg(*[rounded(name, "v") for name in ("mean", "sum", "max")])
    )
    assert collect_sorted_rows(aggregates) == [
        (
            key,
            *[
                float(x.quantize(Decimal("0.1"), ROUND_HALF_UP))
                for x in (sum(g) / len(g), sum(g), max(g))
            ],
        )
        for key, g in enumerate(groups)
    ]


def test_exact_mean_avoids_floating_point_error_at_threshold(spark):
    df = create_local_df(spark, [(0.1,), (0.1,), (0.1,)], "v double").coalesce(1)
    assert collect_sorted_rows(df.agg(F.avg("v") > 0.1, exact("mean", "v") > 0.1)) == [
        (True, False)
    ]


def test_extreme_values_do_not_overflow(spark):
    df = create_local_df(spark, [(9e36,), (1e300,)], "v double")
    assert df.agg(rounded("mean", "v")).first()[0] == pytest.approx(5e299)


def test_aggregates_of_extreme_values_stay_finite_and_preserve_precision(spark):
    groups = [
        [1e303],
        [1e303, -1e303],
        [1.5e308, 1.5e308],
        [1e17, 50.0, -1e17],
        [1e17, -1e17, 50.0],
        [2e6 + 0.1, 0.0],
    ]
    df = create_local_df(
        spark,
        [(key, v) for key, group in enumerate(groups) for v in group],
        "key int, v double",
    )
    aggregates = collect_sorted_rows(
        df.coalesce(1).groupBy("key").agg(rounded("mean", "v"), rounded("max", "v"))
    )
    assert [mean for _, mean, _ in aggregates] == [
        1e303,
        0.0,
        1.5e308,
        16.7,
        16.7,
        1000000.1,
    ]
    assert [maximum for _, _, maximum in aggregates] == list(map(max, groups))


def test_arg_max_skips_nulls_and_breaks_ties_by_smallest_label(spark):
    df = create_local_df(
        spark,
        [("a", None), ("d", 2.0), ("c", 2.0), ("b", 1.0)],
        "label string, v double",
    )
    assert collect_sorted_rows(df.agg(arg_max("label", "v"))) == [("c",)]


def test_count_true_returns_null_when_all_flags_are_null(spark):
    df = create_local_df(
        spark, [(1, None), (2, False), (2, None), (3, True)], "key int, flag boolean"
    )
    assert collect_sorted_rows(df.groupBy("key").agg(count_true("flag"))) == [
        (1, None),
        (2, 0),
        (3, 1),
    ]


def test_correlation_with_a_constant_is_null(spark):
    df = create_local_df(
        spark, [(0.7, float(y)) for y in range(50)], "x double, y double"
    ).repartition(7)
    assert collect_sorted_rows(
        df.agg(correlation("x", "y"), correlation("y", "y"))
    ) == [(None, pytest.approx(1))]


def test_distance_handles_antimeridian_poles_and_antipodes(spark):
    pairs = [(0.0, 179.5, 0.0, -179.5), (90.0, 0.0, 90.0, 77.0), (0.0, 0.0, 0.0, 180.0)]
    df = create_local_df(spark, pairs, "a double, b double, c double, d double")
    distances = df.select(
        F.round(distance_km(make_point("a", "b"), make_point("c", "d")), 3)
    )
    assert collect_sorted_rows(distances) == [(0.0,), (111.195,), (20015.087,)]
