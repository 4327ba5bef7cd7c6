"""Helpers for combining DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Keys = Sequence[str]
Layout = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_UNSHUFFLED_BYTES = 2**20

# Maximum number of salt buckets per group when joining aggregates back to their rows.
_NUM_SALTS = 1024


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_sources(dfs_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-source DataFrames, adding a leading ``source`` column."""
    return union_by_name(
        df.select(F.lit(source).alias("source"), "*")
        for source, df in dfs_by_source.items()
    )


def join_scope_values(
    df: DataFrame, scope_values: DataFrame, by: Keys = ()
) -> DataFrame:
    """Add the columns of ``scope_values``, which must have one row per scope, to each row of ``df``."""
    if by:
        return df.join(scope_values, list(by), "left")
    return df.withColumns(
        {name: scope_values.select(name).scalar() for name in scope_values.columns}
    )


def join_days(df: DataFrame, days: DataFrame, how: str, by: Keys = ()) -> DataFrame:
    """Join a table with at most one row per scope and day. For a single scope, it is small enough to broadcast."""
    return df.join(days if by else F.broadcast(days), [*by, "day"], how)


def merge_by_scope(dfs: Iterable[DataFrame], by: Keys = ()) -> DataFrame:
    """Merge DataFrames with at most one row per scope each, like a full outer join but in a single shuffle."""
    unioned = union_by_name(dfs)
    aggregates = [
        F.first(name, ignorenulls=True).alias(name)
        for name in unioned.columns
        if name not in by
    ]
    return unioned.groupBy(*by).agg(*aggregates)


def with_group_aggregates(
    df: DataFrame, keys: Keys, aggregates: Sequence[Column], salt_cols: Keys
) -> DataFrame:
    """Add per-group ``aggregates`` to each row, using a salted join instead of a window to avoid skew.

    Rows are salted by a hash of ``salt_cols``, and a group's result is replicated for each salt that occurs
    in it. Null keys form a group. ``df`` is read twice, so it should be materialized or cheap to recompute.
    """
    salted = df.withColumns(
        {
            "_group": F.struct(*keys),
            "_salt": F.pmod(F.xxhash64(*salt_cols), F.lit(_NUM_SALTS)),
        }
    )
    groups = salted.groupBy("_group").agg(
        *aggregates, F.collect_set("_salt").alias("_salt")
    )
    return salted.join(
        groups.withColumn("_salt", F.explode("_salt")), ["_group", "_salt"]
    ).drop("_group", "_salt")


def allow_skew_split(df: DataFrame) -> DataFrame:
    """Add a rebalance hint between a potentially skewed join and an adjacent aggregate or window on the same key.

    Adaptive query execution (AQE) only splits a skewed join if no other operator shares its partitioning.
    """
    return df.hint("rebalance")


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` from the JSON length of its rows."""
    return F.sum(F.octet_length(F.to_json(F.struct(df.columns))))


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast join if a stored or cached DataFrame fits in ``max_bytes``, otherwise a sort-merge join.

    AQE would make the same choice, but only after starting to shuffle the other side.
    """
    size_bytes = df.agg(size_in_bytes(df)).first()[0] or 0
    return df.hint("broadcast" if size_bytes <= max_bytes else "merge")


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with no more input splits than cores, to parallelize expensive per-row work.

    A large input already has enough splits and isn't shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def choose_layout(stored_bytes: int) -> Layout:
    """Choose a partitioning strategy for joins and aggregates from the total stored size of the input tables.

    AQE coalesces each shuffle of tiny tables into one partition, but only after running it as a job.
    Coalescing up front avoids both those shuffles and broadcasts. Larger tables are left unchanged.
    """
    return lambda df: (
        df.coalesce(1).hint("merge") if stored_bytes <= MAX_UNSHUFFLED_BYTES else df
    )
