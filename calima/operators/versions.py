"""Build the SCD Type 2 history of each reading, with a validity interval per version."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.operators.frames import Keys
from calima.operators.staging import READING_KEY, parse_raw_rows
from calima.runtime import checkpoint


def build_version_history(
    updates: DataFrame, max_fetches_per_task: int = 100_000
) -> DataFrame:
    """Return one row per change in a reading's value, numbered from 1, with ``valid_from`` and ``valid_to``.

    The number of distinct fetch times bounds the fetches per reading. If it is too large for one task, the fetches
    are range-partitioned to split skewed keys into blocks, and the per-block histories are then merged.
    """
    fetches = (
        parse_raw_rows(updates)
        .groupBy(*READING_KEY, "fetched_at")
        .agg(F.max("value").alias("value"))
    )
    if (
        updates.agg(F.approx_count_distinct("fetched_at")).first()[0]
        <= max_fetches_per_task
    ):
        return _build_versions(fetches, READING_KEY)
    blocks = fetches.repartitionByRange(*READING_KEY, "fetched_at").withColumn(
        "block", F.spark_partition_id()
    )
    return _merge_blocks(checkpoint(_build_versions(blocks, [*READING_KEY, "block"])))


def _build_versions(fetches: DataFrame, keys: Keys) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("fetched_at")
    changes = fetches.withColumn(
        "repeats", _matches_previous_row("value", "value", window)
    ).filter(~F.col("repeats"))
    return changes.select(
        *keys,
        F.row_number().over(window).alias("version"),
        "value",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(window).alias("valid_to"),
    )


def _merge_blocks(versions: DataFrame) -> DataFrame:
    # Each partition boundary splits at most one reading, which bounds the broadcast size.
    joined = versions.join(
        F.broadcast(_compute_block_corrections(versions)),
        [*READING_KEY, "block"],
        "left",
    )
    return joined.filter(
        (F.col("version") > 1) | ~F.col("continues").eqNullSafe(True)
    ).select(
        *READING_KEY,
        (F.col("version") + F.coalesce("shift", F.lit(0))).cast("int").alias("version"),
        "value",
        "valid_from",
        F.coalesce("valid_to", "next_change").alias("valid_to"),
    )


def _compute_block_corrections(versions: DataFrame) -> DataFrame:
    """Compute per-block corrections for readings that span multiple blocks.

    ``continues`` flags a first version that repeats the previous block's last value, ``shift`` is the version
    number offset, and ``next_change`` is the time of the first change in a later block.
    """
    block_stats = versions.groupBy(*READING_KEY, "block").agg(
        row_count().alias("versions"),
        F.min_by("value", "version").alias("first_value"),
        F.max_by("value", "version").alias("last_value"),
        F.min("valid_from").alias("first_from"),
        F.min("valid_to").alias("first_to"),
    )
    reading_window = Window.partitionBy(*READING_KEY)
    ordered_window = reading_window.orderBy("block")
    continues = F.col("continues")
    flagged = block_stats.withColumns(
        {
            "continues": _matches_previous_row(
                "last_value", "first_value", ordered_window
            ),
            "blocks": row_count().over(reading_window),
        }
    )
    cumulative_versions = F.sum(F.col("versions") - continues.cast("int")).over(
        ordered_window
    )
    first_change = F.when(continues, F.col("first_to")).otherwise(F.col("first_from"))
    later_blocks_window = reading_window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return flagged.filter(F.col("blocks") > 1).select(
        *READING_KEY,
        "block",
        continues,
        (cumulative_versions - F.col("versions")).alias("shift"),
        F.min(first_change).over(later_blocks_window).alias("next_change"),
    )


def _matches_previous_row(
    previous_col: str, current_col: str, window: WindowSpec
) -> Column:
    """Check whether a previous row exists and its ``previous_col`` equals this row's ``current_col`` (null-safe)."""
    return (F.row_number().over(window) > 1) & F.lag(previous_col).over(
        window
    ).eqNullSafe(F.col(current_col))
