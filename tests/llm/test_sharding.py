"""Tests that shard assignment is balanced, complete and deterministic."""

import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from calima.llm import jobs
from calima.llm.sharding import assign_shards, write_shards
from tests.building import collect_sorted_rows
from tests.llm.building import make_documents, make_edge_case_documents


def shard_texts(docs, num_shards):
    return assign_shards(
        docs, num_shards, F.octet_length("text"), F.col("text"), F.col("doc_id")
    )


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_splits_skewed_group_and_keeps_small_groups_together(spark, many_partitions):
    input_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 6) AS family", "1 + id * 7 % 100 AS bytes"
    )

    def collect_assignments(df):
        sharded = assign_shards(
            df, 8, F.col("bytes"), F.col("family"), F.col("id"), max_range_rows=500
        )
        return sharded.orderBy("id").toPandas()

    assignments = collect_assignments(input_df)
    assert assignments.id.tolist() == list(range(30_000))
    assert assignments.groupby("shard").bytes.sum().tolist() == pytest.approx(
        [assignments.bytes.sum() / 8] * 8, rel=0.02
    )
    shards_per_group = assignments.groupby("family").shard.nunique()
    assert shards_per_group[shards_per_group > 1].index.tolist() == [-1]
    assert_contiguous_slots(assignments)
    assert assignments.equals(collect_assignments(input_df.repartition(3)))


def test_heavily_duplicated_row_is_distributed_across_shards(spark):
    input_df = spark.range(9000).selectExpr("if(id % 3 = 0, NULL, id) AS doc_id")
    assignments = assign_shards(
        input_df, 12, F.lit(10), F.col("doc_id"), F.col("doc_id")
    ).toPandas()
    assert assignments.doc_id.isna().sum() == 3000
    assert assignments.groupby("shard").size().tolist() == pytest.approx(
        [750] * 12, rel=0.02
    )
    assert_contiguous_slots(assignments)


def test_job_reports_size_checksum_and_shard_for_every_document(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    texts = [
        text.encode()
        for _, text in collect_sorted_rows(
            jobs.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    ]
    assignments = jobs.document_shards(spark, data_dir).orderBy("doc_id").toPandas()
    assert assignments["size"].tolist() == [len(text) + 8 for text in texts]
    assert assignments.text_crc32.tolist() == list(map(zlib.crc32, texts))
    assert assignments.groupby("shard")["size"].sum().tolist() == pytest.approx(
        [assignments["size"].sum() / 24] * 24, rel=0.05
    )
    assert_contiguous_slots(assignments)


def test_output_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        shard_texts(make_documents(spark, [f"{n:03}" for n in range(100)]), 2),
        f"{tmp_path}/out",
        rows_per_file=30,
    )
    slots = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in sorted(tmp_path.rglob("*.parquet"))
    ]
    assert slots == [list(range(30)), list(range(30, 50))] * 2


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    sharded = shard_texts(docs, 3)
    assert collect_sorted_rows(sharded.drop("shard", "slot")) == collect_sorted_rows(
        docs.drop("shard", "slot")
    )
    assert_contiguous_slots(sharded.select("shard", "slot").toPandas())
    assert shard_texts(make_documents(spark, []), 3).isEmpty()
