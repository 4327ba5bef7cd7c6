"""Tests for exact and approximate vector search against brute-force k-NN."""

import numpy as np
import pytest

from calima.jobs import load_cross_check_sql
from calima.llm import jobs
from calima.llm.mtree import BestFirstSearch, MTree, exact_top_k
from calima.llm.multi_index import BinaryCoder, CodeTables, approximate_top_k
from calima.runtime import create_local_df
from tests.building import collect_sorted_rows
from tests.comparing import assert_matches_sql
from tests.llm.building import with_conflicting_columns

INVALID_EMBEDDINGS = [
    (90, None),
    (91, [1.0, None]),
    (92, [float("nan"), 1.0]),
    (93, [float("inf"), 1.0]),
    (None, [9.0, 9.0]),
]


def make_embeddings(spark, rows):
    return create_local_df(spark, rows, "vec_id bigint, embedding array<float>")


def brute_force_knn(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        top_k_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, start=1)
        ]
    return results


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_exact_job_matches_cross_check_sql(spark, corpus_dir):
    job = jobs.exact_neighbours
    assert_matches_sql(
        job(spark, corpus_dir), load_cross_check_sql(job), corpus_dir, ["embeddings"]
    )


@pytest.mark.parametrize("tile_bytes", [4000, 40_000, 2**20])
def test_exact_search_orders_ties_and_duplicates_across_shards(
    spark, many_partitions, monkeypatch, tile_bytes
):
    monkeypatch.setattr("calima.llm.vectors._TILE_BYTES", tile_bytes)
    monkeypatch.setattr("calima.llm.vectors._TILES_PER_CORE", 0)
    vectors = np.random.default_rng(0).integers(-3, 4, (600, 4)) / 2
    vectors[::3], vectors[20] = vectors[0], 0
    embeddings = make_embeddings(spark, enumerate(vectors.tolist()))
    actual = exact_top_k(
        embeddings,
        embeddings.filter("vec_id % 20 = 0"),
        k=7,
        page_size=4,
        shard_rows=100,
        block_rows=8,
    )
    assert collect_sorted_rows(actual) == brute_force_knn(
        (vectors * 1024).astype(int), range(0, 600, 20), 7
    )


@pytest.mark.parametrize("seed", range(4))
def test_mtree_is_exact_and_prunes_most_vectors_in_low_dimensions(seed):
    vectors = np.random.default_rng(seed).integers(-1000, 1000, (4000, 2 + seed))
    query_ids = np.arange(0, 4000, 200)
    search = BestFirstSearch(
        MTree.bulk_load(np.arange(4000), vectors, 8), query_ids, vectors[query_ids], 5
    )
    actual = search.run()
    assert list(zip(*actual.values(), strict=True)) == [
        (q, v, s) for q, _, v, s in brute_force_knn(vectors, query_ids, 5)
    ]
    assert search.computed < 0.25 * len(query_ids) * len(vectors)


def test_exact_search_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-0.0001]),
        (3, [0.0, 0.0]),
        (4, [0.5, 1.0, 7.0]),
        (5, []),
    ]
    embeddings = with_conflicting_columns(
        make_embeddings(spark, [*valid_rows, *INVALID_EMBEDDINGS, (94, [1e30, 0.0])])
    )
    actual = exact_top_k(embeddings, embeddings.filter("vec_id = 1 OR vec_id > 5"))
    assert collect_sorted_rows(actual) == [
        (1, 1, 4, 524288),
        (1, 2, 3, 0),
        (1, 3, 5, 0),
        (1, 4, 2, -1024),
    ]


@pytest.mark.parametrize("radius", [0, 3, 11, 20, 29, 64])
def test_probing_retrieves_every_code_within_the_radius(radius):
    vectors = np.random.default_rng(1).normal(size=(3000, 6))
    tables = CodeTables.of(
        np.arange(3000),
        vectors,
        BinaryCoder.fit(vectors, np.linalg.norm(vectors, axis=1).max()),
    )
    for code, row_indices in zip(
        tables.codes[:20], tables.within(tables.codes[:20], radius), strict=True
    ):
        assert (
            row_indices.tolist()
            == np.flatnonzero(np.bitwise_count(tables.codes ^ code) <= radius).tolist()
        )


def test_approximate_job_meets_recall_target_with_exact_scores(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    ids, vectors = zip(
        *collect_sorted_rows(
            jobs.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
        ),
        strict=True,
    )
    vectors, actual = np.array(vectors), collect_sorted_rows(
        jobs.approximate_neighbours(spark, data_dir)
    )
    expected = brute_force_knn(vectors, ids[::20], 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.95
    assert [row[3] for row in actual] == pytest.approx(
        [vectors[q] @ vectors[v] for q, _, v, _ in actual], rel=1e-12
    )


def test_recall_holds_for_varying_norms_and_queries_outside_calibration_set(
    spark, many_partitions
):
    rng = np.random.default_rng(2)
    vectors = (
        (rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.5, (3000, 1)))
        .astype(np.float32)
        .astype(float)
    )
    embeddings = make_embeddings(spark, enumerate(vectors.tolist()))
    settings = {
        "training_rows": 500,
        "calibration_queries": 50,
        "shard_rows": 700,
        "block_rows": 100,
    }
    actual = collect_sorted_rows(
        approximate_top_k(
            embeddings, embeddings.filter("vec_id % 10 = 0"), k=10, **settings
        )
    )
    assert len(actual) == 3000
    assert recall(actual, brute_force_knn(vectors, range(0, 3000, 10), 10)) >= 0.9


def test_approximate_search_expands_radius_to_find_all_edge_case_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0]),
        (4, [0.5, 1.0]),
        (5, [0.5, 1.0]),
    ]
    embeddings = with_conflicting_columns(
        make_embeddings(spark, [*valid_rows, *INVALID_EMBEDDINGS, (94, [0.0, 0.0])])
    )
    actual = approximate_top_k(
        embeddings, embeddings.filter("vec_id = 1 OR vec_id > 5"), recall=0.1
    )
    assert collect_sorted_rows(actual) == [
        (1, 1, 4, 0.5),
        (1, 2, 5, 0.5),
        (1, 3, 2, -2.0),
    ]


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_empty_candidates_or_queries_return_no_results(spark, search):
    non_empty_df = make_embeddings(spark, [(1, [1.0])])
    empty_df = make_embeddings(spark, [])
    assert search(empty_df, non_empty_df).isEmpty()
    assert search(non_empty_df, empty_df).isEmpty()
