"""Tests for the quality classifier's held-out accuracy and its priors on synthetic sites."""

import pytest
from pyspark.sql import functions as F

from calima.llm import jobs
from calima.llm.quality import drop_low_quality, score_quality, parse_host_and_path
from calima.runtime import create_local_df
from tests.building import collect_sorted_rows
from tests.llm.building import make_documents, make_edge_case_documents, random_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_classifies_held_out_documents_accurately(spark, sample_data):
    docs, labels = (
        jobs.read_table(spark, str(sample_data / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    scored = score_quality(
        docs,
        labels.filter("doc_id % 2 = 0"),
        F.col("source"),
        F.col("lang"),
        max_training_rows=1000,
    )
    held_out = scored.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rate_by_label = dict(
        collect_sorted_rows(
            held_out.groupBy("quality").agg(F.avg(F.col("keep").cast("int")))
        )
    )
    assert keep_rate_by_label[1] > 0.99
    assert keep_rate_by_label[0] < 0.03


def test_site_priors_separate_identical_texts_and_are_smoothed_for_sparse_sites(
    spark, no_broadcast
):
    labels_by_site = {
        "good.example/a": [1] * 60,
        "spam.example/a": [0] * 40,
        "mixed.example/docs": [1] * 30,
        "mixed.example/ads": [0] * 30,
        "tiny.example/a": [0],
        "spam.example/new": [],
    }
    pages = [
        (site, label)
        for site, labels in labels_by_site.items()
        for label in [*labels, None]
    ]
    rows = [
        (doc_id, random_text(0, 50), f"https://{site}/{doc_id}")
        for doc_id, (site, _) in enumerate(pages)
    ]
    docs = create_local_df(spark, rows, "doc_id bigint, text string, url string")
    labels = create_local_df(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(pages)],
        LABELS_SCHEMA,
    )
    scored = collect_sorted_rows(
        score_quality(docs, labels, *parse_host_and_path(F.col("url"))),
        "doc_id",
        "probability",
    )
    prob_by_site = {
        pages[doc_id][0]: probability
        for doc_id, probability in scored
        if pages[doc_id][1] is None
    }
    assert min(prob_by_site["good.example/a"], prob_by_site["mixed.example/docs"]) > 0.9
    assert (
        max(
            prob_by_site["spam.example/a"],
            prob_by_site["spam.example/new"],
            prob_by_site["mixed.example/ads"],
        )
        < 0.1
    )
    # The single negative label is smoothed with a prior weight of two pages, at both the host and path levels.
    assert prob_by_site["tiny.example/a"] == pytest.approx(
        90 / 161 * (2 / 3) ** 2, abs=0.01
    )


@pytest.mark.parametrize("labels", [[], [(5, 1), (5, 1), (4, None), (None, 0), (1, 0)]])
def test_drops_only_blank_texts_without_negative_examples(spark, labels):
    docs = make_edge_case_documents(spark)
    filtered = drop_low_quality(
        docs,
        create_local_df(spark, labels, LABELS_SCHEMA),
        F.col("source"),
        F.col("lang"),
    )
    assert collect_sorted_rows(filtered) == collect_sorted_rows(
        docs.filter(F.col("text").rlike(r"\S"))
    )


def test_empty_input_returns_no_scores(spark):
    assert score_quality(
        make_documents(spark, []),
        create_local_df(spark, [], LABELS_SCHEMA),
        F.col("source"),
        F.col("lang"),
    ).isEmpty()
