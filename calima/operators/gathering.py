"""Repartition long tables with low shuffle volume and a partition size that doesn't grow with the table.

A stored reading takes under two bytes, so an input split or shuffle partition of the usual byte size holds more
rows than an aggregate or a sort can keep in memory. Partitions are therefore sized by row count here.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calima.operators.frames import Keys, union_by_name

ROWS_PER_TASK = 1_500_000

# Partition keys used by :func:`repartition_by_day`.
DAY_SLICE_KEYS = ("day", "slice")


@dataclass(frozen=True)
class DaySizes:
    """A table's total row count and its maximum row count per day."""

    total: int
    largest: int

    @classmethod
    def of(cls, *dfs: DataFrame) -> "DaySizes":
        daily_counts = (
            union_by_name(df.select("day") for df in dfs).groupBy("day").count()
        )
        total, max_per_day = daily_counts.agg(F.sum("count"), F.max("count")).first()
        return cls(total or 0, max_per_day or 0)


def repartition_by_keys(
    df: DataFrame, by: Keys, total: int, shared: Keys = ()
) -> DataFrame:
    """Repartition ``df`` so that aggregates and windows whose keys include ``by`` need no further shuffle.

    ``total`` is the approximate row count and only sizes partitions. Rows of an Arrow batch with equal ``by`` and
    ``shared`` values are packed into one row of arrays for the shuffle. Small tables skip the packing overhead.
    """
    if _is_small(total):
        return df.repartition(*by)
    keys = [*by, *shared]
    value_cols = [name for name in df.columns if name not in keys]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(keys, use_threads=False)
            aggregated = groups.aggregate([(name, "list") for name in value_cols])
            reordered = aggregated.select(
                [*keys, *(f"{name}_list" for name in value_cols)]
            )
            yield from reordered.rename_columns([*keys, *value_cols]).to_batches()

    schema = df.select(
        *keys, *(F.array(name).alias(name) for name in value_cols)
    ).schema.toNullable()
    packed = df.mapInArrow(pack_batches, schema).repartition(
        _num_partitions(df, total), *by
    )
    return packed.select(*keys, F.inline(F.arrays_zip(*value_cols))).select(df.columns)


def repartition_by_day(
    df: DataFrame, sizes: DaySizes, within: Keys = ("city",), shared: Keys = ()
) -> DataFrame:
    """Repartition by ``day`` and an added ``slice`` (a hash bucket of ``within``), so each task reads only a few days.

    A slice is at most a third of a partition, which keeps partitions balanced. The number of slices per day is a
    power of two, so that they align with the city buckets of a stored table.
    """
    min_slices = (
        0
        if _is_small(sizes.total)
        else 3 * _num_partitions(df, sizes.total) * sizes.largest // sizes.total
    )
    num_slices = 1 << min_slices.bit_length()
    sliced = df.withColumn("slice", F.pmod(F.xxhash64(*within), F.lit(num_slices)))
    return repartition_by_keys(sliced, DAY_SLICE_KEYS, sizes.total, [*within, *shared])


def _is_small(total: int) -> bool:
    return total <= ROWS_PER_TASK // 10


def _num_partitions(df: DataFrame, total: int) -> int:
    return max(
        ceil(total / ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism
    )
