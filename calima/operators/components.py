"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calima.runtime import checkpoint

Batches = Iterator[pd.DataFrame]


def connected_components(edges: DataFrame, edges_per_chunk: int = 500_000) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the undirected string edges ``(src, dst)``.

    Each iteration orders the nodes randomly, merges every node into the first node reachable within a chunk
    of edges, and continues with the edges between merged nodes. An iteration is expected to remove at least a
    quarter of the nodes, so the iteration count is logarithmic regardless of chain length. No task holds
    more than one chunk in memory, even when a single node is incident to most edges.
    """
    mappings = []
    while True:
        task = _make_contraction_task(
            seed=len(mappings), edges_per_chunk=edges_per_chunk
        )
        chunk_labels = edges.mapInPandas(task, "node string, first string, turn bigint")
        mapping = checkpoint(
            chunk_labels.groupBy("node").agg(
                F.min(F.struct("turn", "first"))["first"].alias("component")
            )
        )
        mappings.append(mapping)
        edges = checkpoint(_contract_edges(edges, mapping))
        if edges.isEmpty():
            return reduce(_compose_mappings, reversed(mappings))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    contracted = (
        edges.join(mapping.toDF("src", "a"), "src")
        .join(mapping.toDF("dst", "b"), "dst")
        .where("a != b")
    )
    return contracted.select(
        F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")
    ).distinct()


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = earlier.join(later.toDF("component", "final"), "component", "left")
    return joined.select("node", F.coalesce("final", "component").alias("component"))


def _make_contraction_task(
    seed: int, edges_per_chunk: int
) -> Callable[[Batches], Batches]:
    """Build one iteration's ``mapInPandas`` function as a closure, so executors don't need this package installed."""

    def label_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        node_ids = pd.unique(chunk[["src", "dst"]].to_numpy().ravel())
        hashes = pd.util.hash_array(node_ids, hash_key=f"{seed:016d}").view(np.int64)
        nodes = pd.Index(node_ids[np.argsort(hashes)])
        src = nodes.get_indexer(chunk["src"])
        dst = nodes.get_indexer(chunk["dst"])
        parent = np.arange(len(nodes))
        while (parent[src] != parent[dst]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[src], parent[dst]),
                np.minimum(parent[src], parent[dst]),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        return pd.DataFrame(
            {"node": nodes, "first": nodes[parent], "turn": np.sort(hashes)[parent]}
        )

    def label_chunks(batches: Batches) -> Batches:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += len(batch)
            while buffered_rows >= edges_per_chunk:
                rows = pd.concat(buffer)
                yield label_chunk(rows.iloc[:edges_per_chunk])
                buffer = [rows.iloc[edges_per_chunk:]]
                buffered_rows = buffered_rows - edges_per_chunk
        if buffered_rows:
            yield label_chunk(pd.concat(buffer))

    return label_chunks
