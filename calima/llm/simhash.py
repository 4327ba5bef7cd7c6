"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and BK-trees (Burkhard and Keller, CACM 1973)."""

import math
from collections.abc import Sequence
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import long_array, row_count
from calima.llm.rows import (
    nest_row,
    broadcast_if_few_rows,
    document_key,
    hash_bucket,
    num_partitions_for,
    unnest_row,
)
from calima.llm.tasks import Rows, map_rows
from calima.llm.union_find import map_to_roots, union_find
from calima.operators.frames import (
    broadcast_if_small,
    union_by_name,
    ensure_min_parallelism,
    with_group_aggregates,
)
from calima.runtime import checkpoint_to_parquet

_SEED = 42
_HASH_BATCH_SIZE = 2**15
_PROBE_BATCH_SIZE = 512


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = 4096,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit text ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and the component id is the smallest
    ``doc_id`` in the connected component. The search finds every matching pair. Null or blank texts get fingerprint
    0 and are matched normally. Null ids are ignored when choosing the component id, duplicate rows are preserved,
    and other columns are ignored.
    """
    grouped = _group_near_duplicates(docs, shingle_words, max_distance, tree_size)
    components = with_group_aggregates(
        grouped,
        ["group"],
        [F.min("document.doc_id").alias("component_id")],
        ["document"],
    )
    return components.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = 4096,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each ``simhash_groups`` component, unchanged.

    Ties between rows with the same id and text are broken by the other columns: the smallest row as JSON is kept.
    """
    grouped = _group_near_duplicates(docs, shingle_words, max_distance, tree_size)
    doc_counts = checkpoint_to_parquet(
        grouped.groupBy("group", "document").agg(row_count().alias("rows"))
    )
    canonical_key = F.min(F.struct(F.isnull("document.doc_id"), "document"))[
        "document"
    ].alias("keeper")
    with_canonical = with_group_aggregates(
        doc_counts, ["group"], [canonical_key], ["document"]
    )
    duplicates = checkpoint_to_parquet(
        with_canonical.filter("document != keeper OR rows > 1")
    )
    keyed = nest_row(docs, document=document_key())
    deduplicated = keyed.join(
        broadcast_if_few_rows(duplicates), "document", "left_anti"
    )
    tied_keys = duplicates.filter("document = keeper")
    if not tied_keys.isEmpty():
        tied_rows = keyed.join(
            broadcast_if_few_rows(tied_keys), "document", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy("document").agg(
                F.min_by("row", F.to_json("row")).alias("row")
            )
        )
    return unnest_row(deduplicated)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: a bit is set if it is set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z are lower-cased. A text shorter than a shingle counts as one shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, tree_size: int
) -> DataFrame:
    """Return ``(document, fingerprint, group)`` for each row. Fingerprints are deduplicated before the search."""

    def compute_fingerprints(rows: Rows) -> Rows:
        return (
            (document, fingerprint(text or b"", shingle_words))
            for document, text in rows
        )

    texts = ensure_min_parallelism(
        docs.select(document_key().alias("document"), F.col("text").cast("binary"))
    )
    schema = "document struct<doc_id: bigint, text_hash: bigint>, fingerprint bigint"
    fingerprints = checkpoint_to_parquet(map_rows(texts, compute_fingerprints, schema))
    cells = split_into_cells(
        checkpoint_to_parquet(fingerprints.select("fingerprint").distinct()),
        max_distance,
        tree_size,
    )
    trees = checkpoint_to_parquet(_build_bk_trees(cells, tree_size))
    roots = union_find(_search_trees(trees, max_distance))
    return map_to_roots(
        fingerprints.withColumn("group", F.col("fingerprint")),
        broadcast_if_few_rows(roots),
        "group",
    )


def split_into_cells(
    fingerprints: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Return ``(cell, fingerprint)`` rows such that any two fingerprints within ``max_distance`` share a cell.

    ``fingerprints`` should be distinct and materialized. The bits are split into ``max_distance + 1`` blocks. By the
    pigeonhole principle, two matching fingerprints are equal in at least one block, so each value of each block
    defines a cell. An oversized cell, typically caused by a cluster of near duplicates, is split again in the same
    way on the bits that still vary within it. This repeats for as long as splitting is cheaper than searching the
    cell's trees pairwise.
    """
    num_blocks = max_distance + 1
    initial_masks = np.array(
        [
            sum(1 << bit for bit in range(block, 64, num_blocks))
            for block in range(num_blocks)
        ],
        np.uint64,
    )
    pending = fingerprints.withColumns(
        {"cell": F.lit(0), "masks": long_array(initial_masks.view(np.int64).tolist())}
    )
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    should_split = (F.col("crowd") > 2 * num_blocks * tree_size) & (
        F.bit_count("varying") >= num_blocks * math.log2(2 * num_blocks)
    )
    final_cells = []
    while True:
        exploded = pending.withColumn("mask", F.explode("masks"))
        cells = exploded.selectExpr(
            "xxhash64(cell, mask, fingerprint & mask) AS cell", "fingerprint"
        )
        oversized = (
            cells.groupBy("cell")
            .agg(row_count().alias("crowd"), varying_bits)
            .filter(should_split)
        )
        oversized = checkpoint_to_parquet(
            oversized.select(
                "cell",
                _round_robin_bit_masks(F.col("varying"), num_blocks).alias("masks"),
            )
        )
        if oversized.isEmpty():
            return union_by_name([*final_cells, cells])
        with_masks = checkpoint_to_parquet(
            cells.join(broadcast_if_few_rows(oversized), "cell", "left")
        )
        final_cells.append(with_masks.filter("masks IS NULL").drop("masks"))
        pending = with_masks.filter("masks IS NOT NULL")


def _round_robin_bit_masks(bits: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_blocks`` masks."""
    set_bits = F.filter(
        F.expr("transform(sequence(0, 63), n -> 1L << n)"),
        lambda bit: bits.bitwiseAND(bit) != 0,
    )

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, index: index % num_blocks == block)
        return F.aggregate(
            block_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_blocks - 1)), build_mask)


def _build_bk_trees(cells: DataFrame, tree_size: int) -> DataFrame:
    """Build the BK-trees and return one row per tree: ``(shard, tree, fingerprints, edges)``.

    Cells are never split across shards, so every matching pair shares a shard. An oversized shard is split into
    several trees of about ``tree_size`` fingerprints.
    """
    num_shards = num_partitions_for(2 * cells.count(), tree_size)
    sharded = cells.withColumn("shard", hash_bucket(["cell"], num_shards))
    oversized = (
        sharded.groupBy("shard")
        .agg(F.ceil(row_count() / tree_size).alias("trees"))
        .filter("trees > 1")
    )
    sharded = sharded.join(
        broadcast_if_few_rows(oversized, num_shards), "shard", "left"
    )
    tree_id = hash_bucket(["fingerprint"], F.coalesce("trees", F.lit(1))).alias("tree")
    tree_members = sharded.groupBy("shard", tree_id).agg(
        F.sort_array(F.collect_set("fingerprint"))
    )

    def build_trees(rows: Rows) -> Rows:
        return (
            (shard, tree_id, values, build_tree_edges(values))
            for shard, tree_id, values in rows
        )

    return map_rows(
        tree_members,
        build_trees,
        "shard bigint, tree bigint, fingerprints array<bigint>, edges array<int>",
    )


def _search_trees(trees: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that connect all fingerprints within ``max_distance`` of each other.

    Each tree is probed with its own fingerprints and those of later trees in the same shard. The trees are broadcast
    if they are small enough, and otherwise joined to their probes with a shuffle.
    """
    probes = trees.selectExpr(
        "shard", "explode(sequence(0, tree)) AS tree", "fingerprints AS probes"
    )
    trees_with_probes = probes.repartition("shard", "tree").join(
        broadcast_if_small(trees), ["shard", "tree"]
    )

    def search_partition(rows: Rows) -> Rows:
        for values, edges, probe_values in rows:
            yield from _spanning_edges(
                *search_tree(values, edges, probe_values, max_distance)
            )

    return map_rows(
        trees_with_probes.select("fingerprints", "edges", "probes"),
        search_partition,
        "left bigint, right bigint",
    )


def build_tree_edges(values: Sequence[int]) -> list[int]:
    """Build a BK-tree from distinct ``values``. Return each non-root node's edge as ``65 * parent + distance``."""
    children: dict[int, int] = {}
    for node, value in enumerate(values[1:], start=1):
        parent = 0
        while parent != node:
            distance = ((value ^ values[parent]) % 2**64).bit_count()
            parent = children.setdefault(65 * parent + distance, node)
    return list(children)


def search_tree(
    values: Sequence[int], edges: Sequence[int], probes: Sequence[int], radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find all ``(probe, value)`` pairs within ``radius``, using a vectorized breadth-first search.

    By the triangle inequality, a node at distance d only needs its edges from d - radius to d + radius followed.
    """
    node_values = np.array(values, np.int64)
    probe_values = np.array(probes, np.int64)
    children = np.zeros((len(node_values), 65 + 2 * radius), np.int32)
    parents, distances = np.divmod(np.array(edges, np.int64), 65)
    children[parents, distances + radius] = np.arange(1, len(node_values))
    matches = []
    for start in range(0, len(probe_values), _PROBE_BATCH_SIZE):
        probe = probe_values[start : start + _PROBE_BATCH_SIZE]
        node = np.zeros(len(probe), np.int32)
        while len(probe):
            distance = np.bitwise_count((probe ^ node_values[node]).view(np.uint64))
            matches.append(
                np.stack(
                    [probe[distance <= radius], node_values[node[distance <= radius]]]
                )
            )
            candidates = children[
                node[:, None], distance[:, None] + np.arange(2 * radius + 1)
            ]
            probe_index, edge_index = np.nonzero(candidates)
            probe = probe[probe_index]
            node = candidates[probe_index, edge_index]
    left, right = np.concatenate(matches, axis=1)
    return left, right


def _spanning_edges(left: np.ndarray, right: np.ndarray) -> Rows:
    """Reduce the edges to a spanning forest: the same connected components, with at most one edge per fingerprint."""
    values, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    root = np.arange(len(values))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    is_non_root = values != values[root]
    return zip(
        values[is_non_root].tolist(), values[root[is_non_root]].tolist(), strict=True
    )
