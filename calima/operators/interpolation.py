"""Spatial interpolation of city values onto a regular grid."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.functions.geo import EARTH_RADIUS_KM, distance_km, make_point
from calima.operators.neighbours import NEARBY_KM, get_city_points


def interpolate_grid(
    daily: DataFrame,
    cities: DataFrame,
    radius_km: float = NEARBY_KM,
    steps_per_deg: int = 4,
) -> DataFrame:
    """Interpolate daily PM10 onto a regular grid, weighting the cities within the radius by inverse squared distance.

    Each city is exploded into its few nearby grid points, so empty regions of the grid are never generated.
    """
    lat_indexes, lon_indexes = _grid_spans(radius_km, steps_per_deg)
    lon_offset = 180 * steps_per_deg
    grid_point = make_point(
        F.col("lat_index") / steps_per_deg, F.col("lon_index") / steps_per_deg
    )
    grid_weights = (
        get_city_points(cities)
        .withColumn("lat_index", F.explode(lat_indexes))
        .withColumn("lon_index", F.explode(lon_indexes))
        .withColumn(
            "lon_index",
            F.pmod(F.col("lon_index") + lon_offset, F.lit(2 * lon_offset)) - lon_offset,
        )
        .withColumn("point", grid_point)
        .withColumn("km", distance_km("place", "point"))
        .filter(F.col("km") <= radius_km)
        .withColumn("weight", F.greatest("km", F.lit(1.0)) ** -2)
    )
    return (
        daily.dropna(subset="pm10")
        .join(grid_weights, "city")
        .groupBy("day", "lat_index", "lon_index")
        .agg(
            row_count().alias("city_count"),
            (F.sum(F.col("weight") * F.col("pm10")) / F.sum("weight")).alias("pm10"),
        )
    )


def _grid_spans(radius_km: float, steps_per_deg: int) -> tuple[Column, Column]:
    """Return the latitude and longitude grid indexes of the bounding box covering the radius around ``place``."""

    def index_range(lower: Column, upper: Column) -> Column:
        return F.sequence(
            F.floor(lower * steps_per_deg).cast("int"),
            F.ceil(upper * steps_per_deg).cast("int"),
        )

    lat = F.col("place.lat")
    lon = F.col("place.lon")
    angular_radius = radius_km / EARTH_RADIUS_KM
    lat_delta = math.degrees(angular_radius)
    lon_delta = F.degrees(
        F.asin(F.least(math.sin(angular_radius) / F.cos(F.radians(lat)), F.lit(1.0)))
    )
    all_lon_indexes = F.sequence(F.lit(0), F.lit(360 * steps_per_deg - 1))
    return (
        index_range(
            F.greatest(lat - lat_delta, F.lit(-90.0)),
            F.least(lat + lat_delta, F.lit(90.0)),
        ),
        F.when(F.abs(lat) + lat_delta >= 90, all_lon_indexes).otherwise(
            index_range(lon - lon_delta, lon + lon_delta)
        ),
    )
