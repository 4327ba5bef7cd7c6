"""Exact top-k inner-product search using M-trees (Ciaccia, Patella and Zezula, VLDB 1997).

The inner product is not a metric, so an extra coordinate gives all vectors in a tree the same norm (Bachrach et al.,
RecSys 2014). Maximizing the inner product then minimizes Euclidean distance, and the triangle inequality applies.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calima.llm.vectors import (
    Arrays,
    ShardedIndex,
    finite_vectors,
    squared_norm,
    pad_or_truncate,
)
from calima.runtime import checkpoint_to_parquet

# Below this squared norm, every inner product fits in a 64-bit integer.
_MAX_SQUARED_LENGTH = 2.0**62
_NO_SCORE = -(2**63) + 1

# Widen distance bounds by this fraction of the vector norm to allow for floating-point error.
_TOLERANCE = 1e-6


def exact_top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    page_size: int = 32,
    shard_rows: int = 8192,
    block_rows: int = 1024,
) -> DataFrame:
    """Return each query's top ``k`` candidates, or all if there are fewer, as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each component x is quantized to floor(``scale`` * x), so
    scores are exact integer inner products. Ties go to the smaller id, and self-matches by id are excluded. Each
    shard of about ``shard_rows`` candidates is one M-tree, searched best-first in blocks of ``block_rows`` queries.

    Rows are dropped if their id or vector is null, a component is null or non-finite, or their scores could
    overflow 64 bits. Duplicate ids keep their maximum vector. Shorter vectors are zero-padded, and
    other columns are ignored.
    """

    def build_tree(ids: np.ndarray, vectors: np.ndarray) -> Arrays:
        return vars(MTree.bulk_load(ids, vectors, page_size))

    def search_tree(arrays: Arrays, ids: np.ndarray, vectors: np.ndarray) -> Arrays:
        return BestFirstSearch(MTree(**arrays), ids, vectors, k).run()

    index = ShardedIndex.build(
        _quantize_vectors(candidates, scale), build_tree, shard_rows
    )
    schema = "query_id bigint, vec_id bigint, score bigint"
    return index.search(
        _quantize_vectors(queries, scale), search_tree, schema, k, block_rows
    )


def _quantize_vectors(df: DataFrame, scale: int) -> DataFrame:
    vectors = finite_vectors(df).filter(
        squared_norm("vector") * scale**2 < _MAX_SQUARED_LENGTH
    )
    return checkpoint_to_parquet(
        vectors.withColumn(
            "vector", F.transform("vector", lambda x: F.floor(x * scale))
        )
    )


@dataclass(frozen=True)
class MTree:
    """An array-backed M-tree. The page arrays have one row per page (root first) and one column per entry.

    Each entry stores a vector index (-1 if unused) and the distance to its page's routing vector. Entries in
    internal pages also point to a child page, whose vectors all lie within the entry's covering radius.
    """

    ids: np.ndarray
    vectors: np.ndarray
    entry: np.ndarray
    parent_distance: np.ndarray
    radius: np.ndarray
    child: np.ndarray

    @classmethod
    def bulk_load(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> "MTree":
        """Build a balanced tree top-down, using the first vector as the root's routing vector."""
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        pages: list[np.ndarray] = []

        def distances(members: np.ndarray, point: np.ndarray) -> np.ndarray:
            return np.linalg.norm(points[members] - point, axis=-1)

        def add_page(members: np.ndarray, routing_idx: int) -> int:
            page_id = len(pages)
            page = np.tile([[-1.0], [0.0], [0.0], [-1.0]], page_size)
            pages.append(page)
            if len(members) <= page_size:
                page[:2, : len(members)] = members, distances(
                    members, points[routing_idx]
                )
                return page_id
            for slot, group in enumerate(_split_node(points, members, page_size)):
                centre = group[distances(group, points[group].mean(axis=0)).argmin()]
                radius = distances(group, points[centre]).max()
                page[:, slot] = (
                    centre,
                    distances(centre, points[routing_idx]),
                    radius,
                    add_page(group, centre),
                )
            return page_id

        add_page(np.arange(len(ids)), 0)
        entry, parent_distance, radius, child = np.stack(pages, axis=1)
        return cls(
            ids,
            vectors,
            entry.astype(np.int32),
            parent_distance,
            radius,
            child.astype(np.int32),
        )


def _split_node(
    points: np.ndarray, members: np.ndarray, page_size: int
) -> list[np.ndarray]:
    """Bisect ``members`` between distant pivots until each group fits in a page or there are ``page_size`` groups."""
    groups = [members]
    while len(groups) < page_size and len(groups[0]) > page_size:
        group = groups.pop(0)
        group_points = points[group]
        pivot_a = group_points[
            np.linalg.norm(group_points - group_points[0], axis=1).argmax()
        ]
        pivot_b = group_points[np.linalg.norm(group_points - pivot_a, axis=1).argmax()]
        groups += np.array_split(
            group[np.argsort(group_points @ (pivot_a - pivot_b), kind="stable")], 2
        )
        groups.sort(key=len, reverse=True)
    return groups


class BestFirstSearch:
    """Vectorized best-first search of one tree for a block of queries.

    For each query and pending page, ``queue`` holds a lower bound on the distance to any vector in that subtree.
    At each step, every query expands the page with its smallest bound. A query finishes when that bound exceeds
    its search radius (``reach``), the distance to its current k-th best vector.
    """

    def __init__(
        self, tree: MTree, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> None:
        self.tree, self.query_ids = tree, query_ids
        self.queries = pad_or_truncate(queries, tree.vectors.shape[1])
        self.length = np.linalg.norm(tree.vectors, axis=1).max()
        # Scaling a query to the norm of the indexed vectors preserves its ranking and gives the tightest bounds.
        query_norms = np.linalg.norm(self.queries, axis=1)
        self.stretch = self.length / np.maximum(query_norms, 1)
        self.squares = (query_norms * self.stretch) ** 2 + self.length**2
        self.scores = np.full((len(queries), k), _NO_SCORE)
        self.found = np.zeros((len(queries), k), np.int64)
        self.reach = np.full(len(queries), np.finfo(float).max)
        self.queue = np.full((len(queries), len(tree.entry)), np.inf)
        self.router_distance = np.zeros_like(self.queue)
        self.computed = 0

    def run(self) -> Arrays:
        """Return each query's top-k matches as ``query_id``, ``vec_id`` and ``score`` arrays."""
        active = np.arange(len(self.queries))
        self.queue[:, 0] = 0
        self.router_distance[:, 0] = self._distance(
            active, self.queries @ self.tree.vectors[0]
        )
        while len(active):
            page = self.queue[active].argmin(axis=1)
            within_radius = self.queue[active, page] <= self.reach[active]
            active = active[within_radius]
            self._open(active, page[within_radius])
        filled = np.nonzero(self.scores != _NO_SCORE)
        return {
            "query_id": self.query_ids[filled[0]],
            "vec_id": self.found[filled],
            "score": self.scores[filled],
        }

    def _open(self, query: np.ndarray, page: np.ndarray) -> None:
        tree = self.tree
        self.queue[query, page] = np.inf
        # Prune entries using only stored distances: |d(query, router) - d(entry, router)| <= d(query, entry).
        bound = (
            np.abs(self.router_distance[query, page, None] - tree.parent_distance[page])
            - tree.radius[page]
        )
        row, slot = np.nonzero(
            (tree.entry[page] >= 0) & (bound <= self.reach[query, None])
        )
        query, page = query[row], page[row]
        vec_idx = tree.entry[page, slot]
        child = tree.child[page, slot]
        score = np.einsum("ij,ij->i", self.queries[query], tree.vectors[vec_idx])
        self.computed += len(score)

        has_child = child >= 0
        distance = self._distance(query[has_child], score[has_child])
        self.router_distance[query[has_child], child[has_child]] = distance
        self.queue[query[has_child], child[has_child]] = (
            distance - tree.radius[page[has_child], slot[has_child]]
        )

        is_candidate = (
            ~has_child
            & (score >= self.scores[query, -1])
            & (tree.ids[vec_idx] != self.query_ids[query])
        )
        self._keep_best(
            query[is_candidate],
            slot[is_candidate],
            tree.ids[vec_idx[is_candidate]],
            score[is_candidate],
        )

    def _keep_best(
        self, query: np.ndarray, slot: np.ndarray, ids: np.ndarray, score: np.ndarray
    ) -> None:
        updated_queries, row = np.unique(query, return_inverse=True)
        k = self.scores.shape[1]
        pad_width = [(0, 0), (0, self.tree.entry.shape[1])]
        scores = np.pad(
            self.scores[updated_queries], pad_width, constant_values=_NO_SCORE
        )
        neighbour_ids = np.pad(self.found[updated_queries], pad_width)
        scores[row, k + slot], neighbour_ids[row, k + slot] = score, ids
        top_k = np.lexsort((neighbour_ids, -scores))[:, :k]
        self.scores[updated_queries] = np.take_along_axis(scores, top_k, axis=1)
        self.found[updated_queries] = np.take_along_axis(neighbour_ids, top_k, axis=1)
        full_rows = updated_queries[self.scores[updated_queries, -1] != _NO_SCORE]
        self.reach[full_rows] = (
            self._distance(full_rows, self.scores[full_rows, -1])
            + _TOLERANCE * self.length
        )

    def _distance(self, query: np.ndarray, score: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.maximum(self.squares[query] - 2 * self.stretch[query] * score, 0)
        )
