"""Detect cities that are far more polluted than their neighbours, without a pairwise join.

Points are indexed in a spatial tree whose nodes (the ``part`` column) are grid cells, recursively subdivided where
dense. The cities of a leaf are evaluated together. Readings within the radius of all of them are pre-aggregated into
one histogram per day, merged from the largest possible nodes; only boundary points are sent individually.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.functions.decimals import MILLION, to_millionths
from calima.functions.geo import (
    MARGIN_KM,
    bounding_box,
    point_bounding_box,
    grid_cell_id,
    chord_km,
    box_distance_bounds_km,
    neighbour_cells,
    subcell_id,
)
from calima.operators.circle_medians import RadiusMedians
from calima.operators.frames import broadcast_if_small, union_by_name
from calima.operators.neighbours import NEARBY_KM, get_city_points
from calima.runtime import checkpoint

_DAYS_PER_GROUP = 2
_READING_COLUMNS = ["x", "y", "z", "day", "value"]
_OUTLIER_SCHEMA = "x double, y double, z double, day date, value double, neighbours bigint, median double"


def find_hotspots(
    daily: DataFrame,
    cities: DataFrame,
    radius_km: float = NEARBY_KM,
    factor: float = 1.5,
    min_neighbours: int = 3,
    leaf_places: int = 16_384,
) -> DataFrame:
    """Return the city-days whose PM10 exceeds ``factor`` times the median of the other cities within the radius.

    A task holds a few days of data for at most ``leaf_places`` points plus their boundary points. Cities with the
    same location and value are collapsed into one weighted row.
    """
    max_chord_km = chord_km(radius_km)
    city_points = get_city_points(cities)
    paths, levels = _build_spatial_tree(
        city_points.select("place").distinct(), 2 * radius_km, leaf_places
    )
    readings = (
        daily.select("city", "day", "pm10")
        .dropna()
        .join(city_points.join(paths, "place"), "city")
    )
    readings = checkpoint(readings.withColumn("value", to_millionths("pm10")))

    def detect_outliers(group: pa.Table) -> pa.Table:
        points = np.column_stack([group[axis].to_numpy() for axis in "xyz"])
        days, values, weights, is_query = (
            group[name].to_numpy() for name in ("day", "value", "weight", "own")
        )
        results = []
        for day in np.unique(days):
            idx = np.flatnonzero(days == day)
            detector = RadiusMedians(
                points[idx],
                values[idx],
                weights[idx],
                max_chord_km,
                factor,
                min_neighbours,
            )
            outlier_idx, neighbour_counts, medians = detector.outliers(
                np.flatnonzero(is_query[idx])
            )
            results.append((idx[outlier_idx], neighbour_counts, medians))
        idx, neighbour_counts, medians = map(np.concatenate, zip(*results, strict=True))
        outlier_rows = group.select(_READING_COLUMNS).take(idx)
        return outlier_rows.append_column(
            "neighbours", [neighbour_counts]
        ).append_column("median", [medians])

    nearby = _collect_neighbourhood_readings(
        readings, checkpoint(_find_covering_nodes(levels, max_chord_km)), max_chord_km
    )
    groups = nearby.withColumn(
        "period", F.floor(F.unix_date("day") / _DAYS_PER_GROUP)
    ).groupBy("leaf", "period")
    outliers = groups.applyInArrow(detect_outliers, _OUTLIER_SCHEMA)
    return (
        readings.select("*", "place.*")
        .join(outliers, _READING_COLUMNS)
        .select(
            "city",
            "day",
            "pm10",
            "neighbours",
            (F.col("median") / MILLION).alias("neighbour_median"),
        )
    )


def _build_spatial_tree(
    points: DataFrame, cell_km: float, leaf_places: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each point's root-to-leaf ``path``, and one DataFrame of nodes per tree level."""
    cell = grid_cell_id("place", cell_km).cast("string")
    points = points.withColumns({"parent": cell, "part": cell, "path": F.array(cell)})
    paths = []
    levels = []
    while True:
        is_leaf = (
            F.count_distinct("place.x", "place.y", "place.z") <= leaf_places
        ).alias("is_leaf")
        nodes = checkpoint(
            points.groupBy("parent", "part").agg(
                bounding_box("place").alias("box"), is_leaf
            )
        )
        levels.append(nodes)
        if nodes.filter("NOT is_leaf").isEmpty():
            return union_by_name([*paths, points]).select("place", "path"), levels
        node_points = checkpoint(points.join(nodes, ["parent", "part"]))
        paths.append(node_points.filter("is_leaf"))
        child_id = F.concat_ws("/", "part", subcell_id("place", "box", 2))
        child_cols = {
            "parent": F.col("part"),
            "part": child_id,
            "path": F.array_append("path", child_id),
        }
        points = (
            node_points.filter("NOT is_leaf")
            .withColumns(child_cols)
            .select(points.columns)
        )


def _find_covering_nodes(levels: list[DataFrame], max_chord_km: float) -> DataFrame:
    """Find disjoint nodes covering all points in range of each ``leaf``: nodes fully ``inside``, or boundary leaves."""
    leaves = (
        union_by_name(levels)
        .filter("is_leaf")
        .selectExpr("part AS leaf", "box AS leaf_box")
    )
    nearby_cells = neighbour_cells(
        F.substring_index("leaf", "/", 1).cast("bigint"), 1
    ).cast("array<string>")
    frontier = leaves.withColumn("parent", F.explode(nearby_cells))
    covering = []
    min_km, max_km = box_distance_bounds_km("leaf_box", "box")
    for nodes in levels:
        candidates = frontier.join(nodes, "parent").filter(
            min_km <= max_chord_km + MARGIN_KM
        )
        candidates = candidates.withColumn("inside", max_km < max_chord_km - MARGIN_KM)
        covering.append(
            candidates.filter("inside OR is_leaf").select(
                "leaf", "leaf_box", "part", "inside"
            )
        )
        frontier = candidates.filter("NOT inside AND NOT is_leaf").selectExpr(
            "leaf", "leaf_box", "part AS parent"
        )
    return union_by_name(covering)


def _collect_neighbourhood_readings(
    readings: DataFrame, covering: DataFrame, max_chord_km: float
) -> DataFrame:
    """Return each leaf's zero-weight query rows (``own``), boundary readings and coordinate-free interior histogram."""
    counts = readings.groupBy("path", "place", "day", "value").agg(
        row_count().alias("weight")
    )
    by_leaf = counts.withColumn("part", F.element_at("path", -1)).select("*", "place.*")
    queries = by_leaf.selectExpr(
        "part AS leaf", *_READING_COLUMNS, "0L AS weight", "true AS own"
    )
    min_km, _ = box_distance_bounds_km(point_bounding_box("place"), "leaf_box")
    boundary = by_leaf.join(
        broadcast_if_small(covering.filter("NOT inside")), "part"
    ).filter(min_km <= max_chord_km + MARGIN_KM)

    interior_nodes = covering.filter("inside").select("leaf", "part")
    total_weight = F.sum("weight").alias("weight")
    by_node = counts.withColumn("part", F.explode("path")).join(
        interior_nodes, "part", "left_semi"
    )
    histograms = by_node.groupBy("part", "day", "value").agg(total_weight)
    interior = (
        histograms.join(interior_nodes, "part")
        .groupBy("leaf", "day", "value")
        .agg(total_weight)
    )
    return union_by_name(
        [queries, boundary.select("leaf", *_READING_COLUMNS, "weight"), interior]
    ).fillna({"own": False})
