"""Distributed union-find implemented with joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calima.llm.rows import broadcast_if_few_rows
from calima.runtime import checkpoint_to_parquet

# Parent pointers followed per path compression pass. Each pass divides the tree depth by this value plus one.
_POINTER_JUMPS = 3


def union_find(edges: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return ``(node, root)`` for every node that ``edges`` (two bigint columns) connect to a smaller node.

    The root is the smallest node in the component. Each iteration attaches every node to its smallest neighbour,
    compresses the paths and continues with the edges between different roots. Two iterations at least halve the
    node count, regardless of chain length. High-degree nodes are reduced by map-side aggregation.
    ``known`` is a previous result to update incrementally with the new edges.
    """
    edges = edges.toDF("node", "root")
    edges = checkpoint_to_parquet(
        _normalize_edges(edges)
        if known is None
        else _contract_edges(edges, broadcast_if_few_rows(known))
    )
    roots = edges.limit(0) if known is None else known
    while edge_count := edges.count():
        parents = checkpoint_to_parquet(
            edges.groupBy("node").agg(F.min("root").alias("root"))
        )
        parents = _compress_paths(parents, edge_count)
        parent_lookup = broadcast_if_few_rows(parents, edge_count)
        roots = map_to_roots(roots, parent_lookup, "root").unionByName(parents)
        edges = checkpoint_to_parquet(_contract_edges(edges, parent_lookup))
    return checkpoint_to_parquet(roots)


def map_to_roots(df: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    joined = df.join(
        roots.toDF("_node", "_root"), F.col(column) == F.col("_node"), "left"
    )
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_node", "_root")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    return _normalize_edges(
        map_to_roots(map_to_roots(edges, roots, "node"), roots, "root")
    )


def _compress_paths(parents: DataFrame, max_nodes: int) -> DataFrame:
    while True:
        pointers = broadcast_if_few_rows(parents, max_nodes)
        compressed = parents
        for _ in range(_POINTER_JUMPS):
            compressed = map_to_roots(
                compressed.withColumn("previous", F.col("root")), pointers, "root"
            )
        compressed = checkpoint_to_parquet(compressed)
        parents = compressed.select("node", "root")
        if compressed.filter("root != previous").isEmpty():
            return parents
