"""Tests for the corpus pipeline, stage by stage and end to end on edge-case and empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from calima.llm import jobs
from calima.runtime import create_local_df, checkpoint_to_parquet
from tests.building import collect_sorted_rows
from tests.llm.building import make_edge_case_documents


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    tables = [jobs.read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(checkpoint_to_parquet(stage(spark, tables[-1], corpus_dir)))
    docs, filtered, cleaned, deduped, mixed, packed = tables
    assert all(table.dtypes == docs.dtypes for table in tables[:-1])

    labels = jobs.read_table(spark, corpus_dir, "labels").join(
        filtered, "doc_id", "left"
    )
    assert (
        labels.agg(
            F.avg((F.isnotnull("text") == (F.col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.99
    )
    lines = [
        line
        for (text,) in collect_sorted_rows(cleaned, "text")
        for line in text.split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines))
    assert cleaned.filter("n_chars != length(text) OR text = ''").isEmpty()
    assert (
        docs.count()
        > filtered.count()
        > cleaned.count()
        >= deduped.count()
        > 0.7 * docs.count()
    )
    assert mixed.count() > deduped.count()
    assert mixed.subtract(deduped).isEmpty()
    assert collect_sorted_rows(
        packed.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(mixed, "doc_id")
    assert packed.filter(
        "length(ids) != 4 * length OR offset + length > 2048"
    ).isEmpty()


@pytest.mark.parametrize(
    ("condition", "doc_ids"), [("true", [(None,), (4,), (5,)]), ("false", [])]
)
def test_pipeline_handles_edge_case_and_empty_tables(
    spark, tmp_path, condition, doc_ids
):
    make_edge_case_documents(spark).filter(condition).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_local_df(spark, [], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct()
        )
        == doc_ids
    )
