"""Candidate pair generation for lines that share a pivot. All filters are exact, with no false negatives."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.llm.line_similarity import LineSimilarity
from calima.llm.rows import broadcast_if_few_rows, hash_bucket
from calima.operators.frames import with_group_aggregates
from calima.runtime import checkpoint_to_parquet

# Approximate number of lines per tile when self-joining a pivot's lines.
_TILE_LINES = 512

# Approximate cost of counting one shingle or looking up one pair by it, measured in tiled pair comparisons.
_LOOKUP_COST = 8


def find_remaining_candidate_pairs(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return candidate key pairs covering all similar lines with the same pivot and different roots.

    ``members`` has columns ``(pivot, key, root, shingles)``. Cost is linear for the two common kinds of large bucket:
    for near duplicates, only lines outside the largest cluster probe for matches, and templated lines are matched
    on their rarest shingles (prefix filtering).
    """
    unresolved = checkpoint_to_parquet(_filter_unresolved_members(members))
    unresolved_texts = texts.join(
        broadcast_if_few_rows(unresolved.select("key")), "key", "left_semi"
    )
    lines = checkpoint_to_parquet(
        unresolved.join(similarity.bitmaps(unresolved_texts), "key")
    )
    high_cost_members = unresolved.filter(F.col("pairs_per_shingle") > _LOOKUP_COST)
    if high_cost_members.isEmpty():
        return _tiled_candidate_pairs(
            lines.withColumn("rare", F.lit(False)), similarity
        ).distinct()

    shingles = _shingle_frequencies(high_cost_members.join(texts, "key"), similarity)
    prefixes = checkpoint_to_parquet(_rare_prefixes(shingles, similarity))
    rare_keys = prefixes.select("pivot", "key", F.lit(True).alias("rare")).distinct()
    flagged = checkpoint_to_parquet(
        lines.join(rare_keys, ["pivot", "key"], "left").fillna({"rare": False})
    )
    return (
        _tiled_candidate_pairs(flagged, similarity)
        .union(_prefix_candidate_pairs(prefixes, shingles, lines, similarity))
        .distinct()
    )


def _filter_unresolved_members(members: DataFrame) -> DataFrame:
    """Keep the members of pivots whose lines still span multiple clusters.

    Adds the pivot's member count (``crowd``), the root of its ``largest`` cluster, and ``pairs_per_shingle``, the
    cost of a tiled comparison relative to the amount of text.
    """
    clusters = members.groupBy("pivot", "root").agg(
        row_count().alias("lines"), F.sum("shingles").alias("shingles")
    )
    pivot_stats = clusters.groupBy("pivot").agg(
        row_count().alias("groups"),
        F.sum("lines").alias("crowd"),
        F.max(F.struct("lines", "root"))["root"].alias("largest"),
        F.expr(
            "sum(lines) / sum(shingles) * (sum(lines) - max(lines)) AS pairs_per_shingle"
        ),
    )
    return members.join(
        broadcast_if_few_rows(
            pivot_stats.filter("groups > 1").drop("groups"), members.count() // 2
        ),
        "pivot",
    )


def _tiled_candidate_pairs(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Use a tiled self-join to find candidate pairs in which at most one line is ``rare``."""
    tile_counts = lines.groupBy("pivot", "rare").agg(
        F.ceil(row_count() / _TILE_LINES).alias("tiles")
    )
    tile_counts = broadcast_if_few_rows(tile_counts, lines.count())
    tiled = lines.join(tile_counts, ["pivot", "rare"]).withColumn(
        "tile", hash_bucket(["key"], F.col("tiles"))
    )
    probe_lines = (
        lines.filter("root != largest")
        .withColumnRenamed("rare", "rare_itself")
        .join(tile_counts, "pivot")
    )
    probes = probe_lines.filter("NOT (rare AND rare_itself)").selectExpr(
        "*", "explode(sequence(0, tiles - 1)) AS tile"
    )
    pairs = probes.alias("one").join(tiled.alias("other"), ["pivot", "rare", "tile"])
    return _filter_candidate_pairs(
        pairs.filter("other.root = other.largest OR other.root < one.root"), similarity
    )


def _shingle_frequencies(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return one row per line and shingle, where ``holders`` counts the pivot's lines containing that shingle."""
    shingles = checkpoint_to_parquet(
        lines.withColumn("shingle", F.explode_outer(similarity.shingles("line"))).drop(
            "line"
        )
    )
    return checkpoint_to_parquet(
        with_group_aggregates(
            shingles, ["pivot", "shingle"], [row_count().alias("holders")], ["key"]
        )
    )


def _rare_prefixes(shingles: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each line's prefix (its rarest shingles), keeping only prefixes rare enough for a cheap lookup.

    Any similar line of equal or greater size contains at least one prefix shingle (Xiao, Wang, Lin and Yu, WWW 2008).
    """
    line_window = Window.partitionBy("pivot", "key")
    ranked = shingles.withColumn(
        "rarer", F.row_number().over(line_window.orderBy("holders", "shingle")) - 1
    )
    prefixes = ranked.filter(
        F.col("rarer") <= similarity.max_difference(2 * F.col("shingles"))
    )
    with_cost = prefixes.withColumn(
        "cost", F.sum(F.col("holders") - 1).over(line_window) * _LOOKUP_COST
    )
    return with_cost.filter("cost <= crowd")


def _prefix_candidate_pairs(
    prefixes: DataFrame,
    shingles: DataFrame,
    lines: DataFrame,
    similarity: LineSimilarity,
) -> DataFrame:
    """Use prefix filtering to find candidate pairs whose smaller line has a rare prefix."""
    is_joinable = (F.col("holders") > 1) & (
        (F.col("holders") - 1) * _LOOKUP_COST <= F.col("crowd")
    )
    matches = (
        prefixes.filter(is_joinable)
        .alias("a")
        .join(shingles.filter(is_joinable).alias("b"), ["pivot", "shingle"])
    )
    pairs = matches.filter("a.root != b.root AND a.shingles <= b.shingles").selectExpr(
        "pivot", "a.key", "b.key AS partner"
    )
    left = pairs.distinct().join(lines, ["pivot", "key"]).alias("one")
    right = lines.withColumn("partner", F.col("key")).alias("other")
    return _filter_candidate_pairs(left.join(right, ["pivot", "partner"]), similarity)


def _filter_candidate_pairs(pairs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    key_cols = "one.key", "other.key"
    return pairs.filter(similarity.possible("one", "other")).select(
        F.greatest(*key_cols), F.least(*key_cols)
    )
