"""Builders for small test corpora. All text in these tests is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calima.runtime import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key size hash document group shard slot lot offset score rank copies fingerprint keep root".split()


def random_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    sources: Sequence[str | None] = ("web",),
) -> DataFrame:
    """Create documents with sequential IDs starting at 0 and sources assigned round-robin."""
    rows = [
        (n, text, "en", sources[n % len(sources)], len(text or ""))
        for n, text in enumerate(texts)
    ]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, blank and very long texts, duplicate rows and IDs, and conflicting column names."""
    duplicate_row = (5, random_text("twice", 40), "en", "web", 1)
    rows = [
        (None, None, None, None, None),
        (None, random_text("no id", 30), "en", "web", 1),
        (1, None, "en", "web", None),
        (2, "", None, "news", 0),
        (3, " \n\t", "en", None, 3),
        (4, random_text("long", 60_000), "en", "news", 1),
        duplicate_row,
        duplicate_row,
        (5, random_text("same id", 25), "fr", None, 1),
    ]
    return with_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys([*CONFLICTING_COLUMNS, "a.b"], F.lit("mine")))
