"""Tests that source mixes meet their targets, respect epoch caps and are subsets of larger mixes."""

import pytest
from pyspark.sql import functions as F

from calima.llm import jobs
from calima.llm.mixing import cyclic_weights, mix_sources, plan_mix
from calima.runtime import create_local_df
from tests.building import collect_sorted_rows
from tests.llm.building import make_documents, make_edge_case_documents


def test_weights_are_assigned_in_code_point_order(spark):
    docs = make_documents(spark, [""] * 6, ["b", None, "😀", "～", "B", "b"])
    weights = dict(collect_sorted_rows(cyclic_weights(docs, [3, 1, 2])))
    assert weights == {"B": 3, "b": 1, "～": 2, "😀": 3, None: 1}


def test_excess_budget_is_redistributed_and_smaller_mix_is_subset(
    spark, many_partitions
):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id < 1000 THEN 'a' WHEN id < 10000 THEN 'b' END AS source",
    )
    weights = create_local_df(
        spark,
        [("a", 6), ("b", 1), (None, 1), ("absent", 9)],
        "source string, weight int",
    )
    large_plan, small_plan = (
        plan_mix(docs, weights, s, 2, F.lit(10)).orderBy("doc_id").toPandas()
        for s in (1.5, 0.33333)
    )
    assert large_plan.groupby("source", dropna=False).target.max().tolist() == [
        20_000,
        180_000,
        400_000,
    ]
    for plan in large_plan, small_plan:
        by_source = plan.groupby("source", dropna=False)
        assert (by_source.copies.sum() * 10 - by_source.target.max()).abs().max() <= 5
    assert large_plan.copies.max() == 2
    assert (small_plan.copies <= large_plan.copies).all()


def test_job_meets_targets_within_half_a_document(spark, corpus_dir):
    docs = jobs.read_table(spark, corpus_dir, "documents")
    mix = jobs.source_mix(spark, corpus_dir).join(docs, "doc_id").toPandas()
    by_source = mix.groupby("source")
    assert mix["size"].tolist() == [len(text.encode().split()) for text in mix.text]
    assert by_source["size"].sum().equals(by_source.source_size.max())
    assert by_source.target.max().sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (
        (by_source.taken.sum() - by_source.target.max()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert (mix.taken <= 2 * mix["size"]).all()


def test_upsamples_edge_case_rows_unchanged_and_drops_unweighted_sources(spark):
    docs = make_edge_case_documents(spark)
    weights = create_local_df(
        spark, [("web", 1), (None, 1)], "source string, weight int"
    )
    weighted_docs = docs.where("source IS DISTINCT FROM 'news'")
    assert collect_sorted_rows(
        mix_sources(docs, weights, share=1, max_epochs=2)
    ) == collect_sorted_rows(weighted_docs.union(weighted_docs))
    assert mix_sources(make_documents(spark, [None, ""]), weights).isEmpty()
