"""Jobs that apply the corpus operators to stored tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calima.llm import mixing, packing, warc
from calima.llm.line_dedup import dedup_lines
from calima.llm.mtree import exact_top_k
from calima.llm.multi_index import approximate_top_k
from calima.llm.quality import score_quality
from calima.llm.secret_scan import find_secrets
from calima.llm.sharding import assign_shards
from calima.llm.simhash import simhash_groups
from calima.llm.tokens import Encoder
from calima.runtime import new_scratch_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
CONTEXT_LENGTH = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours of every hundredth embedding by integer inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return exact_top_k(
        embeddings, embeddings.filter("vec_id % 100 = 0"), k=10, scale=1024
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours of every twentieth embedding using multi-index hashing."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return approximate_top_k(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 24 size-balanced shards. A document's size is its text bytes plus 8 for its id."""
    text_bytes = F.col("text").cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.length(text_bytes), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.coalesce(F.crc32(text_bytes), F.lit(0)).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64(text_bytes).alias("content"),
    )
    sharded = assign_shards(
        manifest,
        24,
        size=F.col("size"),
        group=F.col("content"),
        identity=F.col("doc_id"),
    )
    return sharded.drop("content").withColumn("grown_shard", F.lit(None).cast("int"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strong secret counts by kind, a digest of those spans, and all spans as a string."""
    strong_spans = F.filter("spans", lambda span: ~span["weak"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality. With no URL, use source as host and language as path."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels, host=F.col("source"), path=F.col("lang"))


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and return each record's metadata."""
    archive_dir = out_dir or new_scratch_path(spark)
    records = warc.read_records(
        warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir),
        archive_dir,
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    groups = simhash_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    plan = mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the packed training sequences, with a checksum instead of its token ids."""
    chunks = tokenize_documents(read_table(spark, data_dir, "documents"))
    return packing.pack_sequences(chunks.drop("ids"), CONTEXT_LENGTH)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` with the production vocabulary and return chunks with their token ``ids`` and checksum."""
    encoder = Encoder.from_file(
        "word_bpe_49k.json", end_id=1, word_by_word=True, folder=tokenizer_dir
    )
    chunks = packing.tokenize_and_chunk(docs, encoder, CONTEXT_LENGTH)
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
