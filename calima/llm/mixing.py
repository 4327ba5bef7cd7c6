"""Weighted source mixing using one hash threshold per source, computed from histograms to avoid a sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calima.llm.rows import nest_row, unnest_row
from calima.operators.frames import broadcast_if_small, union_by_name
from calima.operators.ranking import with_row_number
from calima.runtime import checkpoint_to_parquet

_HASH_BITS = 60
_BUCKET_BITS = 10


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    ranked = with_row_number(
        docs.select("source").distinct(), [F.col("source").asc_nulls_last()], "position"
    )
    weight_idx = ((F.col("position") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", F.get(F.array(*map(F.lit, weights)), weight_idx).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and the ``copies`` to sample.

    The total budget is ``share`` times the corpus size, split across sources by ``weights``, a ``(source, weight)``
    table. Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    ``size`` defaults to the word count. Each source is repeated for as many full epochs as fit its target. To fill
    the remainder, documents that hash below the source's threshold get one extra copy, which meets the target to
    within half a document. For a given ``seed``, results are deterministic and a smaller budget selects a subset
    of a larger one.

    Null is treated as a regular source. A source with no positive weight or no words gets target 0, and one listed
    more than once uses its maximum weight. Null text has size 0. Rows with the same id and text are sampled together.
    Input columns with the same names as the output columns are overwritten.
    """
    size = F.greatest(
        word_count(F.col("text")) if size is None else size.cast("bigint"), F.lit(0)
    )
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _HASH_BITS
    )
    keyed = nest_row(docs, source=F.struct("source"), size=size, hash=sampling_hash)
    sizes = checkpoint_to_parquet(keyed.drop("row"))

    source_weights = weights.groupBy(F.struct("source").alias("source")).agg(
        F.max("weight").alias("weight")
    )
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source", "left")
    )
    sources = checkpoint_to_parquet(
        sources.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    targets = _with_targets(sources, share, max_epochs)
    targets = targets.withColumn(
        "epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    )
    budgets = targets.selectExpr(
        "source", "target - epochs * source_size AS budget"
    ).filter("budget > 0")
    source_plan = checkpoint_to_parquet(
        targets.join(_find_hash_thresholds(sizes, budgets), "source", "left")
    )

    has_extra_copy = F.coalesce(F.col("hash") < F.col("threshold"), F.lit(False))
    return unnest_row(
        keyed.join(broadcast_if_small(source_plan), "source"),
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=(F.col("epochs") + has_extra_copy.cast("int")).cast("int"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, once per copy assigned by ``plan_mix``."""
    nested = nest_row(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), source=F.col("source")
    )
    plan = plan_mix(nested, weights, share, max_epochs, seed=seed)
    return unnest_row(plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))))


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the allocation per unit weight until uncapped sources absorb the rest."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        )
        total_size, capped_size, uncapped_weight = sources.agg(*sums).first()
        next_level = (
            (share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(weight * level, cap.cast("double"))
            )
        level = next_level


def _find_hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's hash threshold at which the cumulative size is closest to its ``budget``.

    Each pass builds a size histogram on the next hash bits, within the bucket where the last pass exceeded the budget.
    """
    pending = budgets.withColumn("bucket", F.lit(0))
    thresholds = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucket_rows = sizes.filter("size > 0").withColumn(
            "bucket", F.shiftright("hash", shift + _BUCKET_BITS)
        )
        bucket_rows = bucket_rows.join(
            broadcast_if_small(pending), ["source", "bucket"]
        )
        histogram = bucket_rows.groupBy(
            "source", "budget", F.shiftright("hash", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("size"),
            F.min("hash").alias("low"),
            F.max("hash").alias("high"),
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("source").orderBy("bucket")
        ) - F.col("size")
        remaining = histogram.withColumn("budget", F.col("budget") - preceding_size)
        boundary = checkpoint_to_parquet(
            remaining.filter("0 <= budget AND budget < size")
        )
        thresholds.append(
            boundary.filter("low = high").selectExpr(
                "source", "low + int(2 * budget > size) AS threshold"
            )
        )
        pending = boundary.filter("low < high").select("source", "bucket", "budget")
        if pending.isEmpty():
            break
    return union_by_name(thresholds)
