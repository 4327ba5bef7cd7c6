"""Approximate nearest neighbour search using multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

The binary codes are learned by iterative quantization (Gong and Lazebnik, CVPR 2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calima.llm.vectors import (
    Arrays,
    ShardedIndex,
    as_matrix,
    finite_vectors,
    squared_norm,
    pad_or_truncate,
)
from calima.operators.frames import union_by_name
from calima.runtime import checkpoint_to_parquet

CODE_BITS = 64

# Start and end bit offsets of each code substring. At about 11 bits each, a shard has a few codes per bucket.
_SUBSTRINGS = tuple(pairwise((0, 11, 22, 33, 44, 54, 64)))
_TABLE_SIZE = 2**11
_ROTATION_STEPS = 30


def approximate_top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    training_rows: int = 10_000,
    calibration_queries: int = 256,
    shard_rows: int = 8192,
    block_rows: int = 1024,
) -> DataFrame:
    """Return each query's approximate top ``k`` candidates (all if fewer) as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the double-precision inner product. Ties go to
    the smaller id, and self-matches by id are excluded. Codes are trained on at most ``training_rows`` candidates,
    and all candidates are indexed. A search retrieves every code within a Hamming radius and reranks the matching
    vectors. The radius is calibrated to reach the target ``recall`` against brute-force results for at most
    ``calibration_queries`` queries. Queries with fewer than ``k`` results are retried with a larger radius.

    Rows are dropped if their id or vector is null, a component is null or non-finite, or their squared norm is 0
    or overflows. Duplicate ids keep their maximum vector. Shorter vectors are zero-padded, and other
    columns are ignored.
    """
    vectors = _filter_valid_vectors(candidates)
    pending = _filter_valid_vectors(queries)
    max_norm = vectors.agg(F.sqrt(F.max(squared_norm("vector")))).first()[0] or 1.0
    sample = _sample_vectors(vectors, training_rows).toArrow()
    coder = BinaryCoder.fit(as_matrix(sample["vector"]), max_norm)
    index = ShardedIndex.build(
        vectors, lambda ids, matrix: vars(CodeTables.of(ids, matrix, coder)), shard_rows
    )

    def search(query_vectors: DataFrame, radius: int) -> DataFrame:
        def search_shard(arrays: Arrays, ids: np.ndarray, matrix: np.ndarray) -> Arrays:
            return CodeTables(**arrays).nearest(
                ids, matrix, coder.query_codes(matrix), radius, k
            )

        schema = "query_id bigint, vec_id bigint, score double, distance bigint"
        return index.search(query_vectors, search_shard, schema, k, block_rows)

    ground_truth = search(
        checkpoint_to_parquet(_sample_vectors(pending, calibration_queries)), CODE_BITS
    )
    radius = ground_truth.agg(F.ceil(F.percentile("distance", recall))).first()[0]
    radius, results = CODE_BITS if radius is None else radius, []
    while True:
        matches = checkpoint_to_parquet(search(pending, radius).drop("distance"))
        completed_ids = matches.filter(F.col("rank") == k).select("query_id")
        pending = checkpoint_to_parquet(
            pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if radius == CODE_BITS or pending.isEmpty():
            return union_by_name([*results, matches])
        results.append(matches.join(completed_ids, "query_id", "left_semi"))
        radius = min(CODE_BITS, 2 * radius + 4)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    norm_sq = squared_norm("vector")
    return checkpoint_to_parquet(
        finite_vectors(df).filter((norm_sq > 0) & (norm_sq < float("inf")))
    )


def _sample_vectors(vectors: DataFrame, sample_size: int) -> DataFrame:
    return vectors.orderBy(F.xxhash64("vec_id", F.lit(1))).limit(sample_size)


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes a vector as the sign bits of its rotated coordinates.

    Vectors are first lifted onto the unit sphere with an extra coordinate, which is 0 for queries. Distance on that
    sphere gives the same ranking as the inner product, regardless of the candidates' norms.
    """

    longest: float
    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float) -> "BinaryCoder":
        """Learn a rotation of the sample's principal axes that minimizes quantization error."""
        points = _lift_to_unit_sphere(sample / max_norm)
        # Count an extra point at the origin so the centre stays off the sphere when all vectors are equal.
        centre = points.sum(axis=0) / (len(points) + 1)
        points -= centre
        axes = np.linalg.eigh(points.T @ points)[1][:, -CODE_BITS:]
        projected = points @ axes
        rotation = _nearest_rotation(
            np.random.default_rng(0).normal(size=(axes.shape[1], CODE_BITS))
        )
        for _ in range(_ROTATION_STEPS):
            rotation = _nearest_rotation(
                rotation + projected.T @ np.sign(projected @ rotation)
            )
        return cls(max_norm, centre, axes @ rotation)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return self._signs(vectors / self.longest)

    def query_codes(self, queries: np.ndarray) -> np.ndarray:
        return self._signs(queries / np.linalg.norm(queries, axis=1, keepdims=True))

    def _signs(self, scaled: np.ndarray) -> np.ndarray:
        points = _lift_to_unit_sphere(pad_or_truncate(scaled, len(self.centre) - 1))
        return np.packbits((points - self.centre) @ self.rotation > 0).view(np.uint64)


def _lift_to_unit_sphere(scaled: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


@dataclass(frozen=True)
class CodeTables:
    """A shard's vectors with one hash table per code substring. Bucket b holds ``rows[starts[b]:starts[b + 1]]``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, coder: BinaryCoder
    ) -> "CodeTables":
        codes = coder.codes(vectors)
        buckets = _buckets(codes).ravel()
        order = np.argsort(buckets, kind="stable")
        starts = np.searchsorted(
            buckets[order], np.arange(len(_SUBSTRINGS) * _TABLE_SIZE + 1)
        )
        return cls(ids, vectors, codes, starts, order // len(_SUBSTRINGS))

    def within(self, codes: np.ndarray, radius: int) -> Iterator[np.ndarray]:
        """For each query code, yield the sorted indices of all rows within Hamming distance ``radius``."""
        tables, flip_masks = _probes(radius)
        for code, query_buckets in zip(codes, _buckets(codes), strict=True):
            probe_buckets = query_buckets[tables] ^ flip_masks
            starts = self.starts[probe_buckets]
            sizes = self.starts[probe_buckets + 1] - self.starts[probe_buckets]
            seen = np.zeros(len(self.ids), bool)
            seen[
                self.rows[
                    np.repeat(starts - sizes.cumsum() + sizes, sizes)
                    + np.arange(sizes.sum())
                ]
            ] = True
            rows = np.flatnonzero(seen)
            yield rows[np.bitwise_count(self.codes[rows] ^ code) <= radius]

    def nearest(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        codes: np.ndarray,
        radius: int,
        k: int,
    ) -> Arrays:
        """Return each query's top ``k`` matches within Hamming distance ``radius``, ranked by inner product."""
        matches = []
        queries = pad_or_truncate(queries, self.vectors.shape[1])
        for query_id, query, code, rows in zip(
            query_ids, queries, codes, self.within(codes, radius), strict=True
        ):
            candidates = rows[self.ids[rows] != query_id]
            scores = np.einsum("ij,j->i", self.vectors[candidates], query)
            shortlist = np.flatnonzero(
                scores >= (np.partition(scores, -k)[-k] if len(scores) > k else -np.inf)
            )
            top_k = shortlist[
                np.lexsort((self.ids[candidates[shortlist]], -scores[shortlist]))[:k]
            ]
            distances = np.bitwise_count(self.codes[candidates[top_k]] ^ code).astype(
                np.int64
            )
            matches.append(
                (
                    np.full(len(top_k), query_id),
                    self.ids[candidates[top_k]],
                    scores[top_k],
                    distances,
                )
            )
        columns = map(np.concatenate, zip(*matches, strict=True))
        return dict(
            zip(("query_id", "vec_id", "score", "distance"), columns, strict=True)
        )


def _buckets(codes: np.ndarray) -> np.ndarray:
    """Return each code's bucket index in each hash table."""
    values = [
        (codes >> low) % (1 << high - low) + table * _TABLE_SIZE
        for table, (low, high) in enumerate(_SUBSTRINGS)
    ]
    return np.column_stack(values).astype(np.int64)


def _probes(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the table index and bit-flip mask for each probe.

    With radius = m * r + a for m substrings, a code within the radius differs by at most r bits in one of the first
    a + 1 substrings, or by at most r - 1 in one of the others.
    """
    sub_radius, remainder = divmod(radius, len(_SUBSTRINGS))
    flip_masks = [
        np.flatnonzero(
            np.bitwise_count(np.arange(1 << high - low)).astype(int)
            <= sub_radius - (table > remainder)
        )
        for table, (low, high) in enumerate(_SUBSTRINGS)
    ]
    return np.repeat(
        np.arange(len(flip_masks)), [len(masks) for masks in flip_masks]
    ), np.concatenate(flip_masks)
