"""Great-circle distances and a 3D grid index for proximity search.

A point is a struct of ``lat`` and ``lon`` in degrees and Cartesian ``x``, ``y`` and ``z`` in kilometres, with the
origin at a corner of the Earth's bounding cube. The grid divides that cube into cells, so the poles and the
antimeridian need no special handling, and the trigonometry runs once per point instead of once per comparison.
"""

import math
from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from calima.functions.columns import ColumnLike, as_column, long_array

EARTH_RADIUS_KM = 6371.0

# This minimum cell size guarantees a unique 64-bit ID for every grid cell.
MIN_CELL_KM = 1 / 64
_CELLS_PER_AXIS = 2**20

# Tolerance for floating-point error in geometric pruning.
MARGIN_KM = 1e-6

_AXES = ("x", "y", "z")


def make_point(lat: ColumnLike, lon: ColumnLike) -> Column:
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    coords = [
        (EARTH_RADIUS_KM * (1 + coord)).alias(axis)
        for axis, coord in zip(_AXES, unit_vector, strict=True)
    ]
    return F.struct(as_column(lat).alias("lat"), as_column(lon).alias("lon"), *coords)


def cartesian_coords_km(point: ColumnLike) -> list[Column]:
    return [as_column(point)[axis] for axis in _AXES]


def distance_km(point: ColumnLike, other: ColumnLike) -> Column:
    """Return the great-circle distance between two points."""
    chord = _euclidean_norm(
        a - b
        for a, b in zip(
            cartesian_coords_km(point), cartesian_coords_km(other), strict=True
        )
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.least(chord / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    )


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def grid_cell_id(point: ColumnLike, size_km: Column | float) -> Column:
    """Return the ID of the grid cell that contains a point."""
    if not isinstance(size_km, Column) and size_km < MIN_CELL_KM:
        raise ValueError(
            f"the radius is too small: it needs grid cells under {MIN_CELL_KM} km"
        )
    return encode_cell_id(
        *[F.floor(coord / size_km) for coord in cartesian_coords_km(point)]
    )


def encode_cell_id(x: Column | int, y: Column | int, z: Column | int) -> Column | int:
    """Pack a cell's three indexes into one integer, which is a much faster join key."""
    return (x * _CELLS_PER_AXIS + y) * _CELLS_PER_AXIS + z


def neighbour_cells(cell_id: Column, max_offset: int) -> Column:
    """Return the IDs of all cells within ``max_offset`` of a cell on every axis, including the cell itself."""
    offsets = long_array(
        encode_cell_id(*offset)
        for offset in product(range(-max_offset, max_offset + 1), repeat=3)
    )
    return F.transform(offsets, lambda offset: cell_id + offset)


def bounding_box(point: ColumnLike) -> Column:
    """Aggregate a group's points into ``low`` and ``high`` bounds for each axis."""
    return F.array(
        *[
            F.struct(F.min(coord).alias("low"), F.max(coord).alias("high"))
            for coord in cartesian_coords_km(point)
        ]
    )


def point_bounding_box(point: ColumnLike) -> Column:
    """Return the bounding box of a single point."""
    return F.array(
        *[
            F.struct(coord.alias("low"), coord.alias("high"))
            for coord in cartesian_coords_km(point)
        ]
    )


def box_distance_bounds_km(box: ColumnLike, other: ColumnLike) -> tuple[Column, Column]:
    """Return the minimum and maximum Euclidean distance between points in two bounding boxes."""
    gaps = [
        (b["low"] - a["high"], a["low"] - b["high"])
        for a, b in zip(_axis_bounds(box), _axis_bounds(other), strict=True)
    ]
    return _euclidean_norm(
        F.greatest(*pair, F.lit(0.0)) for pair in gaps
    ), _euclidean_norm(F.least(*pair) for pair in gaps)


def subcell_id(point: ColumnLike, box: ColumnLike, divisions: Column | int) -> Column:
    """Return the ID of a point's cubic subcell, with ``divisions`` subcells along the box's longest side."""
    max_extent = F.greatest(
        *[bounds["high"] - bounds["low"] for bounds in _axis_bounds(box)]
    )
    scaled_coords = [
        F.try_divide(coord - bounds["low"], max_extent)
        for coord, bounds in zip(
            cartesian_coords_km(point), _axis_bounds(box), strict=True
        )
    ]
    return F.concat_ws(
        ".",
        *[
            F.least(F.floor(coord * divisions), F.lit(divisions - 1))
            for coord in scaled_coords
        ],
    )


def _axis_bounds(box: ColumnLike) -> list[Column]:
    return [as_column(box)[index] for index in range(len(_AXES))]


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))
