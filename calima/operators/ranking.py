"""Global row numbers and ranks that avoid moving the table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calima.functions.columns import long_array, row_count
from calima.operators.frames import Keys, with_group_aggregates
from calima.runtime import checkpoint


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str, by: Keys = ()
) -> DataFrame:
    """Add a 1-based row number within each scope, sorted by ``order_by``.

    Without ``by``, the table is range-partitioned and sorted, numbered within each partition and offset by the
    sizes of the preceding partitions. Only per-partition statistics are collected to the driver. With ``by``,
    each scope is sorted in one task, which suits small scopes such as the city list of a download.
    """
    if by:
        return df.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(*by).orderBy(*order_by))
            .cast("bigint"),
        )
    indexed = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_slice").agg(F.min("_id"), row_count()).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = {
        index: start - first_id
        for (index, first_id, _), start in zip(partition_stats, starts, strict=False)
    }
    offset_array = long_array(
        offsets.get(index, 0) for index in range(max(offsets, default=0) + 1)
    )
    return indexed.select(
        *df.columns, (F.col("_id") + F.get(offset_array, "_slice")).alias(output_col)
    )


def with_rank(
    df: DataFrame, score_col: str, output_col: str, by: Keys = (), key: str = "city"
) -> DataFrame:
    """Rank each scope's rows by ``score_col`` descending, nulls last. Ties share a rank and leave a gap.

    ``key`` uniquely identifies rows, which lets the sort distribute even a very common score across many tasks.
    """
    score_desc = F.col(score_col).desc_nulls_last()
    if by:
        return df.withColumn(
            output_col,
            F.rank().over(Window.partitionBy(*by).orderBy(score_desc)).cast("bigint"),
        )
    numbered = with_row_number(df, [score_desc, F.col(key)], "_position")
    return with_group_aggregates(
        numbered, [score_col], [F.min("_position").alias(output_col)], [key]
    ).drop("_position")


def top_n_per_group(
    df: DataFrame, order_by: Sequence[Column], n: int, by: Keys
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``position``.

    Spark also applies the limit on the map side, so a large group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", row_number).filter(F.col("position") <= n)
