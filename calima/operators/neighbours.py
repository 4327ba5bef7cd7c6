"""Radius and nearest-neighbour searches using equi-joins on grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.functions.geo import (
    MIN_CELL_KM,
    cartesian_coords_km,
    encode_cell_id,
    grid_cell_id,
    distance_km,
    make_point,
)
from calima.operators.frames import allow_skew_split, with_group_aggregates
from calima.operators.ranking import top_n_per_group

NEARBY_KM = 50.0

# Dense cells are salted into tiles of about this many points, so that separate tasks can search them.
_TILE_SIZE = 256
# Cell sizes for the nearest-neighbour search, from 16 m up to a single cell covering the globe.
_CELL_SIZES_KM = [MIN_CELL_KM * 4**level for level in range(11)]
_DISTANCE_DECIMALS = 3


def get_city_points(cities: DataFrame) -> DataFrame:
    """Return ``(city, place)`` for the cities with valid coordinates."""
    has_valid_coords = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    return cities.filter(has_valid_coords).select(
        "city", make_point("lat", "lon").alias("place")
    )


def explode_neighbour_cells(
    points: DataFrame, radius_km: Column | float, cell_km: Column | float
) -> DataFrame:
    """Emit one row for each 3D grid ``cell`` that may contain a point within the radius of ``place``."""
    index_ranges = {
        name: F.sequence(
            F.floor((coord - radius_km) / cell_km),
            F.floor((coord + radius_km) / cell_km),
        )
        for name, coord in zip(
            ("_x", "_y", "_z"), cartesian_coords_km("place"), strict=True
        )
    }
    cells = points.withColumns(index_ranges)
    for name in index_ranges:
        cells = cells.withColumn(name, F.explode_outer(name))
    return cells.withColumn("cell", encode_cell_id(*map(F.col, index_ranges))).drop(
        *index_ranges
    )


def join_within_radius(
    left: DataFrame, right: DataFrame, radius_km: float = NEARBY_KM
) -> DataFrame:
    """Join rows where ``left.place`` and ``right.other_place`` are at most ``radius_km`` apart."""
    tile_count = F.ceil(row_count() / _TILE_SIZE).alias("tiles")
    right_cells = right.withColumn("cell", grid_cell_id("other_place", radius_km))
    right_tiles = with_group_aggregates(
        right_cells, ["cell"], [tile_count], right.columns
    ).withColumn("tile", F.pmod(F.xxhash64(*right.columns), "tiles"))
    left_tiles = (
        explode_neighbour_cells(left, radius_km, radius_km)
        .join(allow_skew_split(right_cells.groupBy("cell").agg(tile_count)), "cell")
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    )
    matches = left_tiles.join(right_tiles, ["cell", "tile"]).filter(
        distance_km("place", "other_place") <= radius_km
    )
    return matches.select(*left.columns, *right.columns)


def nearest_cities(cities: DataFrame, k: int = 3) -> DataFrame:
    """Find each city's ``k`` nearest neighbours at any range, ordered by distance in whole metres and then by name.

    The first pass searches only the smallest enclosing cell with enough candidates. That gives an upper
    bound on the search radius, which the second pass covers in full. Dense areas use smaller cells,
    so the work scales linearly with the number of cities.
    """
    points = get_city_points(cities)
    # Among cities with identical coordinates, only the first k + 1 by name can be a nearest neighbour.
    candidates = _explode_cell_sizes(
        top_n_per_group(points, [F.col("city")], k + 1, ["place"])
    ).select(
        "size",
        "cell",
        F.col("city").alias("neighbour"),
        F.col("place").alias("other_place"),
    )
    eligible = (F.col("count") > k) | (F.col("size") == _CELL_SIZES_KM[-1])
    queries = (
        _explode_cell_sizes(points)
        .join(
            allow_skew_split(
                candidates.groupBy("size", "cell").count().filter(eligible)
            ),
            ["size", "cell"],
            "left_semi",
        )
        .groupBy("city", "place")
        .agg(F.min("size").alias("size"))
    )
    first_pass = _select_nearest(
        queries.withColumn("cell", grid_cell_id("place", F.col("size"))), candidates, k
    )
    radius = (F.max("distance_km") + 10.0**-_DISTANCE_DECIMALS).alias("radius")
    search_radii = first_pass.groupBy("city", "place", "size").agg(radius)
    search_cells = explode_neighbour_cells(search_radii, F.col("radius"), F.col("size"))
    return _select_nearest(search_cells, candidates, k).select(
        "city", "position", "neighbour", "distance_km"
    )


def _explode_cell_sizes(points: DataFrame) -> DataFrame:
    exploded = points.withColumn("size", F.explode(F.lit(_CELL_SIZES_KM)))
    return exploded.withColumn("cell", grid_cell_id("place", F.col("size")))


def _select_nearest(
    search_cells: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    pairs = search_cells.join(candidates, ["size", "cell"]).filter(
        F.col("city") != F.col("neighbour")
    )
    distances = pairs.withColumn(
        "distance_km", F.round(distance_km("place", "other_place"), _DISTANCE_DECIMALS)
    )
    return top_n_per_group(
        distances, [F.col("distance_km"), F.col("neighbour")], k, ["city"]
    )
