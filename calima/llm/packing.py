"""Packing documents into training sequences by best-fit decreasing (Ding et al., ICML 2024)."""

from dataclasses import asdict
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.llm.rows import (
    nest_row,
    broadcast_if_few_rows,
    hash_bucket,
    num_partitions_for,
    unnest_row,
)
from calima.llm.tasks import Rows, map_rows
from calima.llm.tokens import ID_BYTES, Encoder, serialize_token_ids
from calima.operators.frames import ensure_min_parallelism
from calima.runtime import checkpoint_to_parquet

# A sequence id stores the packing group in its high bits and the index within that group in this many low bits.
_SEQUENCE_BITS = 32


def tokenize_and_chunk(docs: DataFrame, encoder: Encoder, window: int) -> DataFrame:
    """Tokenize each ``text`` and split it into chunks of ``window`` tokens plus a remainder.

    Returns ``(doc_id, start, length, doc_tokens, ids)``. A document that fits in one window is never split. A null
    or empty text yields only the end-of-document id. Every row is treated as a document, including duplicates and
    rows with a null id. Other columns are ignored.
    """
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"settings": asdict(encoder)}
    )

    def chunk_partition(rows: Rows) -> Rows:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        worker_encoder = encoder_broadcast.value.setdefault(
            "encoder", Encoder(**encoder_broadcast.value["settings"])
        )
        for doc_id, text in rows:
            ids = worker_encoder.document_ids(text or b"")
            num_tokens = len(ids) // ID_BYTES
            for start in range(0, num_tokens, window):
                chunk = ids[start * ID_BYTES : (start + window) * ID_BYTES]
                yield doc_id, start, len(chunk) // ID_BYTES, num_tokens, chunk

    texts = ensure_min_parallelism(docs.select("doc_id", F.col("text").cast("binary")))
    return map_rows(
        texts,
        chunk_partition,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack_sequences(
    chunks: DataFrame, window: int, lot_pieces: int = 50_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in a sequence of at most ``window`` tokens.

    Chunks are hash-partitioned by ``doc_id`` and ``start`` into packing groups of about ``lot_pieces`` rows. Within
    a group they are placed, longest first, in the best-fitting open sequence. Ties are broken by id and start, so
    the result is deterministic. If duplicate rows skew a group to over twice the target size, it is redistributed by
    row id. Sequence ids are unique but not consecutive. Other columns pass through, and input columns with the same
    name as an output column are replaced.
    """
    sort_key = F.struct((-F.col("length")).alias("room"), "doc_id", "start")
    nested = checkpoint_to_parquet(
        nest_row(
            chunks,
            length=F.col("length"),
            rank=sort_key,
            row_no=F.monotonically_increasing_id(),
        )
    )
    num_chunks = nested.count()
    grouped = _assign_packing_groups(nested.drop("row"), num_chunks, lot_pieces)
    sorted_chunks = grouped.repartition("lot").sortWithinPartitions(
        "lot", "rank", "row_no"
    )

    def pack_partition(rows: Rows) -> Rows:
        for group_id, group_rows in groupby(rows, itemgetter(0)):
            open_sequences = OpenSequenceTree(window)
            for _, row_no, length in group_rows:
                sequence_index, offset = open_sequences.place(length)
                yield row_no, (group_id << _SEQUENCE_BITS) + sequence_index, offset

    assignments = map_rows(
        sorted_chunks.select("lot", "row_no", "length"),
        pack_partition,
        "row_no long, sequence_id long, offset long",
    )
    packed = nested.join(broadcast_if_few_rows(assignments, num_chunks), "row_no")
    return unnest_row(packed, sequence_id=F.col("sequence_id"), offset=F.col("offset"))


def _assign_packing_groups(
    lengths: DataFrame, num_chunks: int, lot_pieces: int
) -> DataFrame:
    num_groups = num_partitions_for(num_chunks, lot_pieces)
    grouped = lengths.withColumn("lot", hash_bucket(["rank"], num_groups))
    skewed_groups = (
        grouped.groupBy("lot")
        .agg(row_count().alias("crowd"))
        .filter(F.col("crowd") > 2 * lot_pieces)
    )
    group_id = F.when(F.col("crowd").isNull(), F.col("lot")).otherwise(
        hash_bucket(["row_no"], num_groups)
    )
    return grouped.join(
        broadcast_if_few_rows(skewed_groups, num_groups), "lot", "left"
    ).withColumn("lot", group_id)


def assemble_sequences(packed: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Concatenate packed chunks into one row per sequence: ``(sequence_id, tokens, offsets, ids)``.

    The ids are padded to ``window`` tokens unless the token count is a power of two.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), chunks.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded = F.when(F.bit_count("tokens") == 1, ids).otherwise(
        F.rpad(ids, window * ID_BYTES, F.lit(serialize_token_ids(pad_id)))
    )
    return sequences.select(
        "sequence_id",
        "tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


class OpenSequenceTree:
    """A segment tree of open sequences, indexed by remaining capacity.

    A leaf stores its own index if any sequence has that remaining capacity, and 0 otherwise. An internal node stores
    the maximum of its children.
    """

    def __init__(self, window: int) -> None:
        self.window = window
        self.opened = 0
        self.leaves = 1 << (window - 1).bit_length()
        self.most_room = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(self.leaves)]

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk in the best-fitting open sequence, or a new one; return the sequence index and offset."""
        if not 0 < length <= self.window:
            raise ValueError(
                f"a piece of {length} tokens doesn't fit a window of {self.window}"
            )
        if self.most_room[1] >= length:
            capacity = self._tightest(length)
            sequence_index = self.by_room[capacity].pop()
            self._update(capacity)
        else:
            capacity = self.window
            sequence_index = self.opened
            self.opened += 1
        if capacity > length:
            self.by_room[capacity - length].append(sequence_index)
            self._update(capacity - length)
        return sequence_index, self.window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.most_room[2 * node] < length)
        return node - self.leaves

    def _update(self, capacity: int) -> None:
        node = self.leaves + capacity
        value = capacity if self.by_room[capacity] else 0
        while node and self.most_room[node] != value:
            self.most_room[node] = value
            node, value = node // 2, max(value, self.most_room[node ^ 1])
