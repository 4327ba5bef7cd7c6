"""Estimate dust transport time between cities using lagged cross-correlation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calima.functions.aggregates import correlation
from calima.functions.columns import row_count
from calima.functions.times import to_epoch_hours
from calima.operators.neighbours import NEARBY_KM, get_city_points, join_within_radius
from calima.operators.ranking import top_n_per_group
from calima.runtime import checkpoint

_BLOCK_HOURS = 7 * 24
# Correlations that agree to this many decimals count as a tie.
_TIE_DECIMALS = 9


def estimate_transport_lags(
    hourly: DataFrame,
    cities: DataFrame,
    column: str = "dust",
    radius_km: float = NEARBY_KM,
    max_lag_hours: int = 6,
    min_matches: int = 48,
) -> DataFrame:
    """For each pair of nearby cities, find the lag of ``city_b`` behind ``city_a`` with the highest correlation.

    Each row in the join holds a week of values as an array. Hours and lags are exploded only after the join and
    feed directly into the map-side partial aggregation, so the exploded rows are never shuffled.
    """
    points = get_city_points(cities)
    city_cols = ["city_a", "city_b"]
    nearby = join_within_radius(
        points.toDF("city_a", "place"), points.toDF("city_b", "other_place"), radius_km
    )
    # A checkpointed numeric surrogate key is much cheaper to group by than two city names.
    pairs = checkpoint(
        nearby.filter("city_a < city_b").select(
            *city_cols, F.monotonically_increasing_id().alias("pair")
        )
    )
    # Force a sort-merge join: broadcasting the series would limit parallelism to the few partitions of pairs.
    blocks = _build_padded_blocks(hourly, column, max_lag_hours).hint("merge")
    matches = (
        pairs.join(blocks.toDF("city_a", "offset", "block", "values_a"), "city_a")
        .join(
            blocks.toDF("city_b", "offset", "block", "values_b"),
            ["city_b", "offset", "block"],
        )
        .withColumn(
            "lag_hours",
            F.explode(F.sequence(F.lit(-max_lag_hours), F.lit(max_lag_hours))),
        )
        .select(
            "*",
            F.posexplode(F.slice("values_a", max_lag_hours + 1, _BLOCK_HOURS)).alias(
                "hour", "a"
            ),
        )
        .withColumn(
            "b", F.get("values_b", F.col("hour") + max_lag_hours + F.col("lag_hours"))
        )
        .dropna(subset=["a", "b"])
    )
    correlations = matches.groupBy("pair", "lag_hours").agg(
        row_count().alias("n"), correlation("a", "b").alias("r")
    )
    valid_lags = correlations.filter(
        (F.col("n") >= min_matches) & F.col("r").isNotNull()
    )
    sort_cols = [
        F.round("r", _TIE_DECIMALS).desc(),
        F.abs("lag_hours"),
        F.col("lag_hours"),
    ]
    return (
        top_n_per_group(valid_lags, sort_cols, 1, ["pair"])
        .join(pairs, "pair")
        .select(*city_cols, "lag_hours", "n", "r")
    )


def _build_padded_blocks(hourly: DataFrame, column: str, padding: int) -> DataFrame:
    """Pack each series into ``(city, offset, block, entries)`` rows, with ``padding`` extra hours on each side.

    Missing hours are null. Only timestamps with the same ``offset`` within the hour can be whole hours apart.
    """
    hour = F.col("hour")
    block_ids = F.sequence(
        F.floor((hour - padding) / _BLOCK_HOURS),
        F.floor((hour + padding) / _BLOCK_HOURS),
    )
    slot = (hour - F.col("block") * _BLOCK_HOURS + padding).cast("int")
    return (
        hourly.dropna(subset=column)
        .withColumns(
            {
                "hour": to_epoch_hours("ts"),
                "offset": F.minute("ts") * 60 + F.second("ts"),
            }
        )
        .withColumn("block", F.explode(block_ids))
        .groupBy("city", "offset", "block")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(slot.alias("slot"), F.col(column).alias("value"))
                )
            ).alias("entries")
        )
        .withColumn("entries", _to_dense_array(F.col("entries")))
    )


def _to_dense_array(entries: Column) -> Column:
    def left_pad_with_nulls(entry: Column, index: Column) -> Column:
        gap_length = entry["slot"] - F.coalesce(
            F.get(entries, index - 1)["slot"] + 1, F.lit(0)
        )
        return F.concat(
            F.array_repeat(F.lit(None).cast("double"), gap_length),
            F.array(entry["value"]),
        )

    return F.flatten(F.transform(entries, left_pad_with_nulls))
