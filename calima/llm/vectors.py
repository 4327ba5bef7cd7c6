"""Shared vector search utilities: vector cleaning, sharded indexing, and batched search across shards."""

import io
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.llm.rows import hash_bucket, num_partitions_for
from calima.operators.ranking import top_n_per_group
from calima.runtime import checkpoint

Arrays = Mapping[str, np.ndarray]

# Approximate per-task memory budget for shards. Queries and their matches get the same budget again.
_TILE_BYTES = 32 * 2**20
_COMPONENT_BYTES, _MATCH_BYTES = 8, 32
_TILES_PER_CORE = 4


def finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``(vec_id, vector)`` for rows with an id and a finite ``embedding``, keeping the max vector per id."""
    vectors = df.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    valid = vectors.filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: F.abs(x) < float("inf"))
    )
    return valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def squared_norm(vector: Column | str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padding shorter vectors."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad rows to ``width``, preserving their inner products with vectors of that width."""
    return np.pad(matrix[:, :width], [(0, 0), (0, max(0, width - matrix.shape[1]))])


@dataclass(frozen=True)
class ShardedIndex:
    """A checkpointed table with one index (a set of arrays) per shard of vectors.

    Vectors are hash-partitioned by id, so shard size is bounded even for clustered or duplicate vectors.
    """

    table: DataFrame
    shards: int
    size: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        index_fn: Callable[[np.ndarray, np.ndarray], Arrays],
        shard_rows: int,
    ) -> "ShardedIndex":
        """Shard the materialized ``vectors`` and apply ``index_fn`` to each shard's ids and matrix."""

        def build_shard(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            buffer = io.BytesIO()
            np.savez(
                buffer, **index_fn(rows["vec_id"].to_numpy(), as_matrix(rows["vector"]))
            )
            return pa.table({"shard": rows["shard"][:1], "arrays": [buffer.getvalue()]})

        num_shards = num_partitions_for(vectors.count(), shard_rows)
        by_shard = vectors.withColumn(
            "shard", hash_bucket(["vec_id"], num_shards)
        ).groupBy("shard")
        table = checkpoint(
            by_shard.applyInArrow(build_shard, "shard bigint, arrays binary")
        )
        return cls(
            table, num_shards, table.agg(F.sum(F.length("arrays"))).first()[0] or 0
        )

    def search(
        self,
        queries: DataFrame,
        search_fn: Callable[[Arrays, np.ndarray, np.ndarray], Arrays],
        schema: str,
        k: int,
        block_rows: int,
    ) -> DataFrame:
        """Return the top ``k`` matches by score for each of the materialized ``queries``, with their ``rank``.

        Ties are broken by the smaller id. ``search_fn`` is called with each shard's arrays and each query block's
        ids and matrix. A task processes a tile of several shards and blocks, so each side is replicated once per
        tile of the other rather than once per block or shard, and only each tile's top matches are emitted.
        Neither side is broadcast.
        """

        def search_tile(tile_shards: pa.Table, tile_queries: pa.Table) -> pa.Table:
            if not tile_shards.num_rows or not tile_queries.num_rows:
                return pa.table({})
            indexes = [
                dict(np.load(io.BytesIO(arrays.as_py())))
                for arrays in tile_shards["arrays"]
            ]
            top_matches = []
            for start in range(0, tile_queries.num_rows, block_rows):
                block = tile_queries.slice(start, block_rows)
                ids, matrix = block["vec_id"].to_numpy(), as_matrix(block["vector"])
                top_matches.append(
                    _top_k_per_query(
                        pa.concat_tables(
                            [
                                pa.table(search_fn(index, ids, matrix))
                                for index in indexes
                            ]
                        ),
                        k,
                    )
                )
            return pa.concat_tables(top_matches)

        def explode_range(count: int) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))

        shard_splits, query_splits = self._tiles(queries, k, block_rows)
        replicated_shards = self.table.withColumn(
            "across", F.col("shard") % shard_splits
        ).withColumn("down", explode_range(query_splits))
        replicated_queries = queries.withColumn(
            "down", hash_bucket(["vec_id"], query_splits)
        ).withColumn("across", explode_range(shard_splits))
        tiles = replicated_shards.groupBy("across", "down").cogroup(
            replicated_queries.groupBy("across", "down")
        )
        matches = tiles.applyInArrow(search_tile, schema)
        ranked = top_n_per_group(
            matches, [F.col("score").desc(), F.col("vec_id")], k, ["query_id"]
        )
        return ranked.select(
            "query_id", F.col("position").alias("rank"), *matches.columns[1:]
        )

    def _tiles(self, queries: DataFrame, k: int, block_rows: int) -> tuple[int, int]:
        """Return the smallest shard and query split counts that fit the task budget and keep all cores busy."""
        bytes_per_query = F.size("vector") * _COMPONENT_BYTES + k * _MATCH_BYTES
        query_count, total_bytes = queries.agg(
            row_count(), F.sum(bytes_per_query)
        ).first()
        target_tiles = (
            _TILES_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
        )
        shard_splits = min(
            self.shards, max(num_partitions_for(self.size, _TILE_BYTES), target_tiles)
        )
        min_query_splits = min(
            num_partitions_for(query_count, block_rows),
            num_partitions_for(target_tiles, shard_splits),
        )
        return shard_splits, max(
            num_partitions_for(total_bytes or 0, _TILE_BYTES), min_query_splits
        )


def _top_k_per_query(matches: pa.Table, k: int) -> pa.Table:
    ordered = matches.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    query_ids = ordered["query_id"].to_numpy()
    return ordered.filter(
        np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
    )
