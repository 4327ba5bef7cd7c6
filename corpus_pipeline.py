"""Turn raw documents into packed training sequences: filter, deduplicate lines and documents, mix, pack.

Each stage handles nulls, blank or very long text, duplicate rows and empty input as documented by its operator.
All stages except the last preserve their input columns, including any extra ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calima.llm import jobs, packing
from calima.llm.line_dedup import dedup_lines
from calima.llm.mixing import cyclic_weights, mix_sources
from calima.llm.quality import drop_low_quality
from calima.llm.rows import nest_row, unnest_row
from calima.llm.simhash import drop_near_duplicates
from calima.runtime import checkpoint_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    return drop_low_quality(
        docs,
        jobs.read_table(spark, sf_dir, "labels"),
        host=F.col("source"),
        path=F.col("lang"),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and recompute ``n_chars``. Drop documents that become blank."""
    deduplicated = dedup_lines(
        nest_row(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    remaining_docs = deduplicated.filter(
        (F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return unnest_row(
        remaining_docs, text=F.col("text"), n_chars=F.length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each group of near-duplicate documents."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to match its target weight."""
    return mix_sources(
        docs, cyclic_weights(docs, jobs.SOURCE_WEIGHTS), jobs.MIX_SHARE, jobs.MAX_EPOCHS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token IDs and position in a packed sequence. Upsampled documents are packed once per copy."""
    return packing.pack_sequences(jobs.tokenize_documents(docs), jobs.CONTEXT_LENGTH)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
