"""Tests for SimHash fingerprints, BK-trees and connected components against brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash

from calima.llm import jobs
from calima.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    search_tree,
    simhash_groups,
    split_into_cells,
    build_tree_edges,
)
from calima.llm.union_find import union_find
from calima.runtime import create_local_df
from tests.building import collect_sorted_rows
from tests.llm.building import make_documents, make_edge_case_documents, random_text
from tests.llm.graphs import find_component_roots


def reference_simhash(*shingles):
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    ("text", "shingles"),
    [
        (" \x0b", []),
        ("Éa\tB", ["Éa b"]),
        ("a b\x0cc\xa0d e", ["a b c\xa0d", "b c\xa0d e"]),
        pytest.param("a " * 70_000 + "b c", ["a a a"], id="long"),
    ],
)
def test_fingerprint_bit_requires_strict_majority_of_shingles(text, shingles):
    assert fingerprint(text.encode(), 3) % 2**64 == reference_simhash(*shingles)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_finds_all_values_within_radius(radius):
    rng = random.Random(radius)
    values = list(
        {rng.getrandbits(12) ^ rng.choice([0, -1, -(2**63)]) for _ in range(700)}
    )
    matches = zip(
        *search_tree(values[:300], build_tree_edges(values[:300]), values, radius),
        strict=True,
    )
    assert sorted(matches) == sorted(
        (a, b) for a in values for b in values[:300] if distance(a, b) <= radius
    )


def test_cluster_spanning_multiple_trees_matches_brute_force(spark, no_broadcast):
    words = random_text("base", 150).split()
    texts = [
        " ".join([*words[: n % 150], str(n), *words[n % 150 :]]) for n in range(300)
    ] + [random_text(1, 50)] * 100
    _, fingerprints, components = zip(
        *collect_sorted_rows(simhash_groups(make_documents(spark, texts), tree_size=8)),
        strict=True,
    )
    assert list(components) == find_component_roots(
        fingerprints, lambda a, b: distance(a, b) <= 2
    )
    assert 2 < len(set(components)) < len(set(fingerprints))


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_similar_fingerprints_split_into_small_cells_without_losing_edges(
    spark, max_distance
):
    rng = random.Random(3)
    varying_bits_mask = sum(1 << bit for bit in range(0, 64, max(3, max_distance + 1)))
    fingerprints = list(
        {rng.getrandbits(63) & varying_bits_mask ^ -12345 for _ in range(1500)}
    )
    fingerprints_df = create_local_df(spark, zip(fingerprints), "fingerprint bigint")
    assignments = collect_sorted_rows(
        split_into_cells(fingerprints_df, max_distance, tree_size=8)
    )
    cells_by_fingerprint = defaultdict(set)
    for cell, value in assignments:
        cells_by_fingerprint[value].add(cell)
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(a, b) <= max_distance
    ]
    assert len(edges) >= 50 * max_distance
    assert all(cells_by_fingerprint[a] & cells_by_fingerprint[b] for a, b in edges)
    assert (
        max(Counter(cell for cell, _ in assignments).values()) < len(fingerprints) / 10
    )


def test_job_matches_brute_force(spark, corpus_dir):
    docs = collect_sorted_rows(
        jobs.read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    fingerprints = [fingerprint(text.encode(), 3) % 2**64 for _, text in docs]
    roots = find_component_roots(fingerprints, lambda a, b: distance(a, b) <= 2)
    expected = [
        (doc[0], f"{bits:016x}", docs[root][0])
        for doc, bits, root in zip(docs, fingerprints, roots, strict=True)
    ]
    assert collect_sorted_rows(jobs.simhash_components(spark, corpus_dir)) == expected


def test_edge_case_rows_deduplicate_to_one_per_group(spark):
    docs = make_edge_case_documents(spark)
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        docs.filter("doc_id = 1 OR length(text) > 3").distinct()
    )
    assert simhash_groups(make_documents(spark, [])).isEmpty()


def test_union_find_handles_sorted_and_shuffled_chains_and_star_graphs(spark):
    shuffled = random.Random(0).sample(range(1000, 1100), 100)
    edges = [
        *zip(range(99), range(1, 100), strict=True),
        *zip(shuffled, shuffled[1:], strict=False),
        (7000, 7000),
    ]
    edges += [(3000, leaf) for leaf in range(2000, 3000)]
    roots = union_find(create_local_df(spark, edges, "a bigint, b bigint"))
    assert collect_sorted_rows(roots.groupBy("root").count()) == [
        (0, 99),
        (1000, 99),
        (2000, 1000),
    ]
