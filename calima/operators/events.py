"""Pollution events that span neighbouring cities and days."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.functions.geo import (
    MARGIN_KM,
    bounding_box,
    grid_cell_id,
    chord_km,
    box_distance_bounds_km,
    distance_km,
    neighbour_cells,
    subcell_id,
)
from calima.operators.components import connected_components
from calima.operators.frames import union_by_name, with_group_aggregates
from calima.operators.neighbours import NEARBY_KM, get_city_points
from calima.runtime import checkpoint

# Parts with more than _CROWD cities are split _CROWD_CUTS ways along their longest side. Smaller parts are split
# finely enough to separate all their cities.
_CROWD, _CROWD_CUTS, _FINE_CUTS = 32, 4, 2**30


def exceedance_events(
    daily: DataFrame, cities: DataFrame, radius_km: float = NEARBY_KM
) -> DataFrame:
    """Assign each city-day over the PM10 limit to an event: its connected component of neighbouring exceedances.

    Neighbours are at most ``radius_km`` and one day apart. Grid cells are small enough that all cities in a cell
    are neighbours, so the graph has one node per cell and day, regardless of city density.
    """
    cell_size_km = (chord_km(radius_km) - MARGIN_KM) / math.sqrt(3)
    city_cells = get_city_points(cities).withColumn(
        "cell", grid_cell_id("place", cell_size_km)
    )
    exceedances = (
        daily.filter("pm10_over_who").select("city", "day").join(city_cells, "city")
    )
    exceedances = checkpoint(
        exceedances.withColumn("node", F.concat_ws(" ", "cell", F.unix_date("day")))
    )
    members = exceedances.select("city", "day", "node").join(
        connected_components(_find_edges(exceedances, radius_km)), "node"
    )
    earliest = F.min(F.struct("day", "city"))
    event_aggs = [
        earliest["day"].alias("event_day"),
        earliest["city"].alias("event_city"),
        row_count().alias("event_nodes"),
        F.count_distinct("city").alias("event_cities"),
        F.max("day").alias("event_last_day"),
    ]
    return with_group_aggregates(
        members, ["component"], event_aggs, ["city", "day"]
    ).drop("node", "component")


def _candidate_node_pairs(exceedances: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` node pairs at most two cells and one day apart, in one direction, including self-pairs."""
    nodes = exceedances.select("node", "cell", "day").distinct()
    cells = nodes.select("cell").distinct()
    cell_pairs = cells.withColumn(
        "other", F.explode(neighbour_cells(F.col("cell"), 2))
    ).filter("cell <= other")
    lookup_keys = nodes.join(
        cell_pairs.join(cells.toDF("other"), "other"), "cell"
    ).selectExpr(
        "node AS src", "other AS cell", "explode(array(day - 1, day, day + 1)) AS day"
    )
    return lookup_keys.join(nodes, ["cell", "day"]).selectExpr("src", "node AS dst")


def _find_edges(exceedances: DataFrame, radius_km: float) -> DataFrame:
    """Find the node pairs that have two cities within the radius, without cross-joining their cities.

    Two parts are connected if their sample cities are within the radius, and pruned if their bounding boxes are
    too far apart. Unresolved node pairs are retried after subdividing only the parts involved.
    """
    members = exceedances.selectExpr("node AS parent", "node AS part", "place")
    candidates = _candidate_node_pairs(exceedances).selectExpr(
        "*", "src AS one_parent", "dst AS other_parent"
    )
    edges = []
    min_distance, max_distance = box_distance_bounds_km("one.box", "other.box")
    is_connected = distance_km("one.sample", "other.sample") <= radius_km
    while True:
        part_aggs = (
            bounding_box("place").alias("box"),
            F.min("place").alias("sample"),
            row_count().alias("n"),
        )
        parts = (
            members.groupBy("parent", "part")
            .agg(F.struct("part", *part_aggs))
            .drop("part")
        )
        part_pairs = candidates.join(parts.toDF("one_parent", "one"), "one_parent")
        part_pairs = part_pairs.join(
            parts.toDF("other_parent", "other"), "other_parent"
        )
        part_pairs = checkpoint(
            part_pairs.filter(min_distance <= chord_km(radius_km) + MARGIN_KM)
        )
        edges.append(part_pairs.filter(is_connected).select("src", "dst").distinct())
        # For two single-point parts the min and max distances are equal, so the sample check is conclusive.
        unresolved = checkpoint(
            part_pairs.filter(~is_connected & (min_distance < max_distance)).join(
                edges[-1], ["src", "dst"], "left_anti"
            )
        )
        if unresolved.isEmpty():
            return checkpoint(union_by_name(edges))
        candidates = unresolved.selectExpr(
            "src", "dst", "one.part AS one_parent", "other.part AS other_parent"
        )
        parts_to_split = unresolved.select(F.inline(F.array("one", "other"))).distinct()
        subcell = subcell_id(
            "place",
            "box",
            F.when(F.col("n") > _CROWD, _CROWD_CUTS).otherwise(_FINE_CUTS),
        )
        members = members.join(parts_to_split, "part").select(
            F.col("part").alias("parent"),
            F.concat_ws("/", "part", subcell).alias("part"),
            "place",
        )
