"""Tests that sequence packing preserves all tokens, adds little padding and uses best-fit placement."""

import random
import zlib
from dataclasses import replace
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from calima.llm import jobs, tokens
from calima.llm.packing import (
    OpenSequenceTree,
    assemble_sequences,
    tokenize_and_chunk,
    pack_sequences,
)
from calima.llm.tokens import Encoder, serialize_token_ids
from calima.runtime import create_local_df
from tests.building import collect_sorted_rows
from tests.llm.building import (
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)

EDGE_CASE_STRINGS = [
    " ",
    "\n",
    ".",
    "\x0b",
    "\x1c",
    "\xa0",
    "́",
    "'s",
    "'",
    "Σ",
    "İ",
    "e",
    "1",
    "<|endoftext|>",
    "😀",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder.from_file("word_bpe_49k.json", end_id=1, word_by_word=True)


@pytest.fixture(scope="module")
def whole_text_encoder(encoder):
    return replace(encoder, word_by_word=False)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3)).map("".join))
def test_word_by_word_encoding_matches_whole_text_encoding(
    encoder, whole_text_encoder, text
):
    assert encoder.document_ids(text.encode()) == whole_text_encoder.document_ids(
        text.encode()
    )


def test_latin_characters_match_whole_text_encoding(encoder, whole_text_encoder):
    text = " ".join(
        f"{c} {c}{c}!? Ab{c}, {c}s." for c in map(chr, range(0x260))
    ).encode()
    assert encoder.document_ids(text) == whole_text_encoder.document_ids(text)


def test_word_cache_eviction_preserves_token_ids(
    encoder, whole_text_encoder, monkeypatch
):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 7)
    text = f"{random_text(0, 10)} {random_text(0, 30)} {random_text(0, 5)}".encode()
    assert replace(encoder).document_ids(text) == whole_text_encoder.document_ids(text)


@pytest.mark.parametrize("window", [1, 2, 64, 100])
def test_tree_selects_best_fit_sequence(window):
    rng = random.Random(window)
    tree = OpenSequenceTree(window)
    sequence_lengths = {}
    for length in (rng.randint(1, window) for _ in range(1000)):
        best_fit_offset = max(
            (used for used in sequence_lengths.values() if used + length <= window),
            default=0,
        )
        sequence_id, offset = tree.place(length)
        assert offset == best_fit_offset == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length


def test_job_packs_every_token_once_with_little_padding(spark, corpus_dir, encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    expected = []
    for doc_id, text in collect_sorted_rows(
        jobs.read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        chunks = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected += [
            (
                doc_id,
                start,
                len(chunk),
                zlib.crc32(serialize_token_ids(*chunk)),
                len(ids),
            )
            for start, chunk in chunks.items()
        ]
    packed = jobs.packed_pieces(spark, corpus_dir)
    assert collect_sorted_rows(packed.drop("sequence_id", "offset")) == expected
    sequences = packed.orderBy("offset").toPandas().groupby("sequence_id")
    for _, chunks in sequences:
        assert chunks.offset.tolist() == list(accumulate(chunks.length, initial=0))[:-1]
    assert sequences.length.sum().max() == 2048
    assert sequences.length.sum().mean() > 0.99 * 2048


def test_duplicate_chunks_are_distributed_across_packing_groups(spark, no_broadcast):
    chunks = spark.range(3000).selectExpr(
        "bigint(NULL) AS doc_id", "0L AS start", "3L AS length"
    )
    packed = pack_sequences(with_conflicting_columns(chunks), window=10, lot_pieces=300)
    assert packed.select("sequence_id", "offset").distinct().count() == 3000
    assert (
        max(
            count
            for _, count in collect_sorted_rows(
                packed.groupBy(packed.sequence_id.bitwiseAND(-(2**32))).count()
            )
        )
        < 600
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    rows = [
        (n, 0, len(ids), serialize_token_ids(*ids))
        for n, ids in enumerate([[5] * 4, [6] * 5, [7]])
    ]
    packed = pack_sequences(
        create_local_df(
            spark, rows, "doc_id bigint, start bigint, length bigint, ids binary"
        ),
        window=7,
    )
    assert collect_sorted_rows(
        assemble_sequences(packed, window=7, pad_id=9).drop("sequence_id")
    ) == [
        (4, [0], serialize_token_ids(5, 5, 5, 5)),
        (6, [0, 5], serialize_token_ids(6, 6, 6, 6, 6, 7, 9)),
    ]


def test_edge_case_rows_are_fully_tokenized(spark, encoder, whole_text_encoder):
    docs = make_edge_case_documents(spark)
    texts = collect_sorted_rows(docs, "doc_id", "text")
    encoded_docs = [
        (doc_id, whole_text_encoder.document_ids((text or "").encode()))
        for doc_id, text in texts
    ]
    expected = [
        (doc_id, offset // 4, ids[offset : offset + 400])
        for doc_id, ids in encoded_docs
        for offset in range(0, len(ids), 400)
    ]
    actual = collect_sorted_rows(
        pack_sequences(tokenize_and_chunk(docs, encoder, 100), 100),
        "doc_id",
        "start",
        "ids",
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)
