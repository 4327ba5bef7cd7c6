"""Size-balanced sharding using sampled split points, as in sample sort (Frazer and McKellar, JACM 1970)."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calima.functions.columns import long_array, row_count
from calima.llm.rows import nest_row, unnest_row
from calima.runtime import checkpoint_to_parquet

# A row's key is its group hash, with this many low bits replaced by those of its identity hash.
_MEMBER_BITS = 24
_MEMBER_MASK = (1 << _MEMBER_BITS) - 1

# A range is oversized if its load exceeds 1. Splits target a much lower load, using this many samples per unit load.
_TARGET_LOAD = 1 / 3
_SAMPLES_PER_LOAD = 24


class _KeyRange(NamedTuple):
    number: int
    low: int
    high: int
    rows: int
    size: int
    load: float


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group: Column,
    identity: Column,
    tolerance: float = 0.02,
    max_range_rows: int = 10_000_000,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive ``slot`` within it, balancing shards by total size.

    Keys are sampled with probability proportional to ``size``, and the key space is range-partitioned at the sample
    quantiles. Exact statistics are then computed for each range, and any range that exceeds ``tolerance`` of a shard
    or ``max_range_rows`` is resampled and split again. Shards consist of contiguous ranges, so their sizes differ by
    about the tolerance, or by one row if rows are larger than that. Rows in the same ``group`` are co-located unless
    the group alone exceeds the range limits, in which case it is split by ``identity``. Only the sample and one row
    per range are collected to the driver, and sorting is done within each range.

    Null or negative sizes count as 0, and null groups and identities are treated as ordinary values. Duplicate rows
    get adjacent slots unless they alone exceed the range limits, in which case they are split by input position.
    Small inputs may leave some shards empty. Input columns named ``shard`` or ``slot`` are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key = (
        F.xxhash64(group)
        .bitwiseAND(~_MEMBER_MASK)
        .bitwiseOR(F.xxhash64(identity).bitwiseAND(_MEMBER_MASK))
    )
    keyed = nest_row(
        df, key=key, identity=identity, size=F.greatest(size.cast("bigint"), F.lit(0))
    )

    sizes = checkpoint_to_parquet(keyed.select("key", "size"))
    max_range_size = max(
        1.0, (sizes.agg(F.sum("size")).first()[0] or 0) / num_shards * tolerance
    )
    load = F.col("size") / max_range_size + 1 / max_range_rows
    split_points, ranges = _compute_key_ranges(sizes.withColumn("load", load))
    if hot_keys := [
        key_range.low
        for key_range in ranges
        if key_range.load > 1 and key_range.rows > 1
    ]:
        keyed = checkpoint_to_parquet(_salt_hot_keys(keyed, hot_keys))
        split_points, ranges = _compute_key_ranges(keyed.withColumn("load", load))
    shard_by_range, first_slot_by_range = _assign_ranges_to_shards(
        ranges, len(split_points) + 1, num_shards
    )

    offset_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("key", "identity")) - 1
    )
    return unnest_row(
        keyed.withColumn("range", _range_index(split_points)),
        shard=F.get(long_array(shard_by_range), "range").cast("int"),
        slot=F.get(long_array(first_slot_by_range), "range") + offset_in_range,
    )


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 1_000_000
) -> None:
    """Write the result of ``assign_shards`` to a new ``output_dir`` as ``shard=.../part=...``, sorted by slot."""
    parts = nest_row(
        sharded, shard=F.col("shard"), part=F.floor(F.col("slot") / rows_per_file)
    )
    sorted_parts = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "row.slot"
    )
    unnest_row(sorted_parts, shard=F.col("shard"), part=F.col("part")).write.parquet(
        output_dir, partitionBy=["shard", "part"]
    )


def _salt_hot_keys(keyed: DataFrame, hot_keys: Sequence[int]) -> DataFrame:
    """Salt ``hot_keys`` within their group's key space. The result is non-deterministic and must be materialized."""
    key = F.col("key")
    salt = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(_MEMBER_MASK)
    salted_key = F.when(
        F.array_contains(long_array(hot_keys), key), key.bitwiseXOR(salt)
    )
    return keyed.withColumn("key", salted_key.otherwise(key))


def _compute_key_ranges(loads: DataFrame) -> tuple[list[int], list[_KeyRange]]:
    """Split until only single-key ranges can be oversized; return the split points and the non-empty ranges."""
    split_points: list[int] = []
    while True:
        with_range = loads.withColumn("range", _range_index(split_points))
        range_stats = with_range.groupBy("range").agg(
            F.min("key"), F.max("key"), row_count(), F.sum("size"), F.sum("load")
        )
        ranges = sorted(_KeyRange(*row) for row in range_stats.collect())
        oversized = [
            key_range
            for key_range in ranges
            if key_range.load > 1 and key_range.low < key_range.high
        ]
        if not oversized:
            return split_points, ranges
        in_oversized_range = F.array_contains(
            long_array(key_range.number for key_range in oversized), F.col("range")
        )
        samples = _sample_keys(with_range, in_oversized_range, seed=len(split_points))
        split_points = sorted(
            [
                *split_points,
                *(
                    point
                    for key_range in oversized
                    for point in _choose_split_points(
                        key_range, samples[key_range.number]
                    )
                ),
            ]
        )


def _range_index(split_points: Sequence[int]) -> Column:
    """Count the sorted ``split_points`` that are less than or equal to ``key``, using binary search."""
    boundaries = long_array(split_points)
    steps = long_array(
        1 << bit for bit in reversed(range(len(split_points).bit_length()))
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, (count + step - 1).cast("int")) <= F.col("key"),
            count + step,
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0).cast("bigint"), advance)


def _sample_keys(
    with_range: DataFrame, predicate: Column, seed: int
) -> dict[int, list[tuple[int, float]]]:
    """Sample keys in proportion to their load and return ``(key, inverse-probability-weighted load)`` per range."""
    probability = F.least(F.col("load") * _SAMPLES_PER_LOAD, F.lit(1.0))
    uniform_draw = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 11) / float(
        1 << 53
    )
    sampled = (
        with_range.filter((uniform_draw < probability) & predicate)
        .groupBy("range", "key")
        .agg(F.sum(F.col("load") / probability))
    )
    samples = defaultdict(list)
    for range_index, key, load in sampled.collect():
        samples[range_index].append((key, load))
    return samples


def _choose_split_points(
    key_range: _KeyRange, sample: Sequence[tuple[int, float]]
) -> list[int]:
    """Choose split points for an oversized range: at group boundaries if it spans several, else within its group."""
    step = (
        1
        if key_range.low >> _MEMBER_BITS == key_range.high >> _MEMBER_BITS
        else 1 << _MEMBER_BITS
    )
    loads: Counter[int] = Counter()
    for key, load in sorted(sample):
        loads[key - key % step] += load
    split_points, running_load = set(), 0.0
    for key, load in loads.items():
        running_load += load
        if load > _TARGET_LOAD:
            split_points.add(key)
        if running_load > _TARGET_LOAD:
            split_points.add(key + step)
            running_load = 0.0
    midpoint = (key_range.low // step + key_range.high // step + 1) // 2 * step
    return [
        point for point in split_points if key_range.low < point <= key_range.high
    ] or [midpoint]


def _assign_ranges_to_shards(
    ranges: Sequence[_KeyRange], num_ranges: int, num_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard and first slot. Each shard ends closest to an equal share of the remaining size."""
    shard_by_range = [0] * num_ranges
    first_slot_by_range = [0] * num_ranges
    remaining_size = sum(key_range.size for key_range in ranges)
    shard = shard_size = slot = 0
    for key_range in ranges:
        if (
            shard_size
            and shard < num_shards - 1
            and shard_size + key_range.size / 2 > remaining_size / (num_shards - shard)
        ):
            shard = shard + 1
            remaining_size = remaining_size - shard_size
            shard_size = 0
            slot = 0
        shard_by_range[key_range.number], first_slot_by_range[key_range.number] = (
            shard,
            slot,
        )
        shard_size += key_range.size
        slot += key_range.rows
    return shard_by_range, first_slot_by_range
