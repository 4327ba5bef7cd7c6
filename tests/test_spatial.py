"""Tests for spatial jobs: brute-force comparisons on skewed data, and dense clusters too large for brute force."""

import random

import pytest
from pyspark.sql import functions as F

from calima.jobs import load_cross_check_sql
from calima.operators.components import connected_components
from calima.operators.events import exceedance_events
from calima.operators.hotspots import find_hotspots
from calima.operators.neighbours import nearest_cities
from calima.operators.rollups import aggregate_daily_air
from calima.operators.staging import stage_air
from calima.operators.transport import estimate_transport_lags
from calima.plans import spatial
from calima.runtime import create_local_df
from calima.sources.tables import Tables
from tests.building import (
    make_daily_series,
    day,
    make_historical_air,
    collect_sorted_rows,
    make_series,
    table,
    write_tables,
)
from tests.comparing import assert_matches_sql

DENSE_CITY_COUNT = 30_000


@pytest.fixture(scope="module")
def uneven_map(spark, tmp_path_factory) -> str:
    """Write a global city dataset with clusters of very different density, including at a pole and across the date line."""
    rng = random.Random(8)
    regions = [
        (0, 0, 90, 180, 80),
        (89.5, 0, 0.5, 180, 60),
        (-5, 180, 2, 2, 200),
        (40, 9, 0.2, 0.2, 700),
        (40, 9.6, 1e-5, 1e-5, 60),
    ]
    points = [
        (
            lat + rng.uniform(-lat_spread, lat_spread),
            (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
        )
        for lat, lon, lat_spread, lon_spread, count in regions
        for _ in range(count)
    ]
    cities = [
        (f"{rng.random():.9f}", *point, None, 1)
        for point in points + rng.choices(points[::20], k=150)
    ]
    levels = [None, 10.0, 10.1, 15.0, 20.0, 30.0, 30.3, 46.0]
    air_rows = [
        row
        for city in cities
        for row in make_daily_series(city[0], "pm10", rng.choices(levels, k=6))
    ]
    return write_tables(
        spark, tmp_path_factory.mktemp("map"), {"cities": cities, "raw_air": air_rows}
    )


@pytest.mark.parametrize(
    "job",
    [
        spatial.nearest_cities,
        spatial.local_pollution_hotspots,
        spatial.pm10_map_grid,
        spatial.exceedance_clusters,
    ],
)
def test_grid_search_matches_brute_force(spark, uneven_map, many_partitions, job):
    assert_matches_sql(job(spark, uneven_map), load_cross_check_sql(job), uneven_map)


def test_hotspots_match_brute_force_with_small_leaf_size(
    spark, uneven_map, many_partitions
):
    tables = Tables(spark, uneven_map)
    hotspots = find_hotspots(
        aggregate_daily_air(tables["raw_air"]), tables["cities"], leaf_places=40
    )
    assert_matches_sql(
        hotspots, load_cross_check_sql(spatial.local_pollution_hotspots), uneven_map
    )


def test_hotspots_match_brute_force_in_dense_cluster_wider_than_radius(spark, tmp_path):
    rng = random.Random(9)
    cities = [
        (str(i), 10 + rng.random(), 20 + rng.random(), None, 1) for i in range(2000)
    ]
    pm10_by_city = {
        name: [round(rng.uniform(0, 60) * (lat - 9), 1) for _ in range(4)]
        for name, lat, *_ in cities
    }
    air_rows = [
        row
        for name, values in pm10_by_city.items()
        for row in make_daily_series(name, "pm10", values)
    ]
    data_dir = write_tables(spark, tmp_path, {"cities": cities, "raw_air": air_rows})
    job = spatial.local_pollution_hotspots
    assert_matches_sql(job(spark, data_dir), load_cross_check_sql(job), data_dir)


@pytest.mark.parametrize(
    ("degrees_apart", "events"), [(0.54, 2), (0.4697, 2), (0.4693, 1)]
)
def test_dense_clusters_form_one_event_only_if_closest_points_are_within_radius(
    spark, degrees_apart, events
):
    clustered_cities = spark.range(80_000).selectExpr(
        "string(id) AS city",
        f"10d + id % 2 * {degrees_apart} + id div 2 % 200 / 10000 AS lat",
        "20d + id div 400 / 10000 AS lon",
    )
    non_exceeding_cities = create_local_df(
        spark, [("north", 10.3, 20.0), ("south", 10.2, 20.0)], clustered_cities.schema
    )
    daily = clustered_cities.selectExpr(
        "city", "date '2026-01-05' AS day", "true AS pm10_over_who"
    )
    event_sizes = (
        exceedance_events(daily, clustered_cities.union(non_exceeding_cities))
        .groupBy("event_city")
        .count()
    )
    assert collect_sorted_rows(event_sizes, "count") == [(80_000 // events,)] * events


def make_dense_cities(spark, spread_degrees):
    """Build a dense cluster of cities too large for a pairwise self-join."""
    return spark.range(DENSE_CITY_COUNT).selectExpr(
        "format_string('%05d', id) AS city",
        f"10d + id % 200 / 200 * {spread_degrees} AS lat",
        f"20d + id div 200 / 200 * {spread_degrees} AS lon",
        "date '2026-01-05' AS day",
        "if(id = 7, 90d, 50d) AS pm10",
        "true AS pm10_over_who",
    )


@pytest.mark.parametrize("spread_degrees", [0, 0.1])
def test_dense_cluster_is_processed_without_pairwise_join(spark, spread_degrees):
    dense_df = make_dense_cities(spark, spread_degrees)
    cities = dense_df.select("city", "lat", "lon")
    daily = dense_df.drop("lat", "lon")
    assert (
        nearest_cities(cities).filter("distance_km < 0.1").count()
        == 3 * DENSE_CITY_COUNT
    )
    events = (
        exceedance_events(daily, cities).select("event_city", "event_nodes").distinct()
    )
    assert collect_sorted_rows(events) == [("00000", DENSE_CITY_COUNT)]
    assert collect_sorted_rows(find_hotspots(daily, cities)) == [
        ("00007", day(0), 90.0, DENSE_CITY_COUNT - 1, 50.0)
    ]


def test_connected_components_span_chunks_and_long_chains(spark, many_partitions):
    chain_edges = [(f"c{i}", f"c{i + 1}") for i in range(600)]
    star_edges = [("hub", f"h{i}") for i in range(300)]
    edges = create_local_df(
        spark, [*chain_edges, *star_edges, ("alone", "alone")], "src string, dst string"
    ).repartition(6)
    components = connected_components(edges, edges_per_chunk=40).groupBy("component")
    assert collect_sorted_rows(
        components.agg(F.count("node"), F.collect_set(F.left("node", F.lit(1)))).drop(
            "component"
        )
    ) == [
        (1, ["a"]),
        (301, ["h"]),
        (601, ["c"]),
    ]


def test_transport_lag_is_positive_when_dust_reaches_second_city_later(spark):
    rng = random.Random(6)
    dust_values = [float(rng.randrange(100)) for _ in range(400)]
    start_hours = {"A": 0, "B": 4, "Far": 0, "Off the hour": 0.5}
    rows = [
        row
        for city, start in start_hours.items()
        for row in make_series(city, "dust", dust_values, start)
    ]
    raw_df = make_historical_air(spark, rows + make_series("Flat", "dust", [0.7] * 400))
    cities = table(
        spark,
        "cities",
        [
            (city, 5.0 if city == "Far" else 0.0, 0.0, None, 1)
            for city in [*start_hours, "Flat"]
        ],
    )
    assert collect_sorted_rows(estimate_transport_lags(stage_air(raw_df), cities)) == [
        ("A", "B", 4, 400, pytest.approx(1))
    ]
