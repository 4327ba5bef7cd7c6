"""Exact and near-duplicate line removal across a corpus. Runs entirely in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calima.llm.line_pairs import find_remaining_candidate_pairs
from calima.llm.line_similarity import LineSimilarity
from calima.llm.rows import nest_row, broadcast_if_few_rows, document_key, unnest_row
from calima.llm.union_find import map_to_roots, union_find
from calima.operators.frames import broadcast_if_small
from calima.runtime import checkpoint_to_parquet


def dedup_lines(docs: DataFrame, similarity: LineSimilarity | None = None) -> DataFrame:
    """Keep only the first line of each cluster of similar lines in ``docs``, and add a ``removed_lines`` count.

    Text is split on line feeds. Two lines are linked if they are equal, or if they share a MinHash band and the exact
    Jaccard index of their character shingles meets the threshold. Each connected component keeps its first line,
    ordered by document id and then line number. Bucket sizes are not capped: lines are first compared with their
    bucket's pivot, then those still in different clusters are compared pairwise, unless an exact bound prunes the pair.

    Blank lines and null or empty texts are always preserved. If every line is removed, the text becomes empty.
    Null ids sort last. Rows with the same id and text are treated as one document and get the same result. Other
    columns pass through unchanged, except that an existing ``removed_lines`` column is overwritten.
    """
    similarity = similarity or LineSimilarity()
    lines = _explode_lines(docs)
    sketches = checkpoint_to_parquet(similarity.sketches(lines))
    members = checkpoint_to_parquet(_bucket_members(sketches))
    candidate_keys = checkpoint_to_parquet(
        sketches.filter("copies > 1")
        .select("key")
        .union(members.select("key"))
        .distinct()
    )
    occurrences = checkpoint_to_parquet(
        lines.join(broadcast_if_few_rows(candidate_keys), "key", "left_semi")
    )
    first_occurrence = F.min(F.struct("place", "check", "line")).alias("first")
    distinct_lines = checkpoint_to_parquet(
        occurrences.groupBy("key").agg(first_occurrence).select("key", "first.*")
    )
    roots = _cluster_similar_lines(
        members, distinct_lines.select("key", "line"), similarity
    )
    return _remove_lines(
        docs,
        checkpoint_to_parquet(
            _find_lines_to_remove(occurrences, distinct_lines, roots)
        ),
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its corpus position (``place``) and two independent hashes."""
    exploded = docs.select(document_key().alias("document"), "text").select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return exploded.filter(F.btrim("line", F.lit(" \t\r")) != "").select(
        F.xxhash64("line").alias("key"),
        F.xxhash64(F.lit(1), "line").alias("check"),
        F.struct(
            F.isnull("document.doc_id").alias("no_id"), "document", "line_no"
        ).alias("place"),
        "line",
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``(bucket, key, copies)`` for LSH buckets that contain more than one distinct line."""
    bands = F.array(sketches.drop("key", "copies").columns)
    banded = sketches.select(F.explode(bands).alias("bucket"), "key", "copies")
    shared_buckets = checkpoint_to_parquet(
        banded.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return banded.join(broadcast_if_few_rows(shared_buckets), "bucket", "left_semi")


def _cluster_similar_lines(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return each linked line's cluster root. A bucket's pivot is its most frequent line, likely the original."""
    priority = F.shiftleft(
        F.least("copies", F.lit(2**15 - 1)), 48
    ) + F.shiftrightunsigned("key", 16)
    pivots = members.groupBy("bucket").agg(F.max_by("key", priority).alias("pivot"))
    pivot_pairs = members.join(
        broadcast_if_few_rows(pivots, members.count() // 2), "bucket"
    ).filter("key != pivot")
    pivot_comparisons = checkpoint_to_parquet(
        similarity.compared(pivot_pairs.select("key", "pivot").distinct(), texts)
    )
    roots = union_find(pivot_comparisons.filter("similar").select("key", "other"))

    pivot_members = pivot_comparisons.selectExpr(
        "other AS pivot", "key", "shingles", "key AS root"
    )
    pairs = find_remaining_candidate_pairs(
        map_to_roots(pivot_members, broadcast_if_few_rows(roots), "root"),
        texts,
        similarity,
    )
    return union_find(
        similarity.compared(pairs, texts).filter("similar").select("key", "other"),
        known=roots,
    )


def _find_lines_to_remove(
    occurrences: DataFrame, distinct_lines: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return each document's sorted line numbers for lines that are not the first in their cluster.

    The second hash guards against collisions: a line that matches another only on its 64-bit key is kept.
    """
    clustered = map_to_roots(
        distinct_lines.selectExpr("key AS root", "place"),
        broadcast_if_few_rows(roots),
        "root",
    )
    first_positions = (
        clustered.groupBy("root").agg(F.min("place").alias("place")).select("place")
    )
    verified = occurrences.join(
        broadcast_if_few_rows(distinct_lines.select("key", "check")),
        ["key", "check"],
        "left_semi",
    )
    duplicates = verified.select("place").subtract(first_positions)
    return duplicates.groupBy("place.document").agg(
        F.sort_array(F.collect_list("place.line_no")).alias("removed")
    )


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    joined = nest_row(docs, document=document_key()).join(
        broadcast_if_small(removals), "document", "left"
    )
    text = F.col("row.text")
    removed = F.col("removed")

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(
            F.transform(line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    # Wrap the split in a single-element array so it is evaluated once per text instead of once per line.
    deduplicated_text = F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[
        0
    ]
    return unnest_row(
        joined,
        text=F.when(removed.isNull(), text).otherwise(deduplicated_text),
        removed_lines=F.coalesce(F.array_size(removed), F.lit(0)),
    )
