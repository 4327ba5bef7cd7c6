"""DataFrame helpers shared by the corpus operators. All row processing stays in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def document_key() -> Column:
    """Build a composite document key from the id and text hash. Null and duplicate ids are allowed."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def nest_row(df: DataFrame, /, **helper_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``helper_columns``, avoiding name collisions between them."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in helper_columns.items()),
    )


def unnest_row(df: DataFrame, /, **output_columns: Column) -> DataFrame:
    """Restore the columns nested by ``nest_row`` and add ``output_columns``, replacing any with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns
            | {name: column.alias(name) for name, column in output_columns.items()}
        ).values()
    )


def broadcast_if_few_rows(
    df: DataFrame, row_count_bound: int | None = None
) -> DataFrame:
    """Hint a broadcast join if ``df`` has few enough rows, and a sort-merge join otherwise.

    ``df`` should be materialized and have only a few numeric columns. ``row_count_bound`` is an upper bound on its
    row count, if known. In a sort-merge join, adaptive query execution splits the skewed keys of the other side,
    provided that no aggregate or window on the join key follows directly.
    """
    can_broadcast = (
        df.count() if row_count_bound is None else row_count_bound
    ) <= MAX_BROADCAST_ROWS
    return df.hint("broadcast" if can_broadcast else "merge")


def hash_bucket(columns: Sequence[Column | str], buckets: Column | int) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed bucket id in ``[0, buckets)``."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets))


def num_partitions_for(total: int, partition_size: int) -> int:
    """Return the number of partitions needed for ``total`` items, with a minimum of one."""
    return max(1, -(-total // partition_size))
