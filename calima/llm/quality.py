"""Document quality scoring by hierarchical empirical Bayes, combining a text classifier with host and path priors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.llm.rows import nest_row, broadcast_if_few_rows, document_key, unnest_row
from calima.llm.tasks import Rows, map_rows
from calima.llm.text_classifier import (
    FEATURE_COUNT,
    TextClassifier,
    extract_text_features,
)
from calima.operators.frames import ensure_min_parallelism
from calima.runtime import checkpoint_to_parquet

_KEY_SCHEMA = (
    "document struct<doc_id: bigint, text_hash: bigint>, host bigint, path bigint"
)

# Bounds on the prior strength, as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1000.0


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the host and first path segment of a URL. Both are null if the URL can't be parsed."""
    path = F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/?([^/]*)", 1)
    return F.lower(F.try_parse_url(url, F.lit("HOST"))), path


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = 20_000,
) -> DataFrame:
    """Score each row of ``docs``, returning ``(doc_id, evidence, host_rate, path_rate, probability, keep)``.

    A text classifier is trained on at most ``max_training_rows`` documents whose ``quality`` in ``labels`` is 0 or 1.
    Each document then contributes its label, or its predicted probability if unlabelled, to the quality rate of its
    host and path. Host rates are shrunk towards the corpus rate and path rates towards their host's rate, with the
    shrinkage estimated from the variance between hosts and between paths. The leave-one-out path rate is the prior,
    which the classifier's ``evidence`` (a log likelihood ratio) updates to the posterior ``probability``. ``keep`` is
    true if that is at least ``threshold``.

    Null or blank texts get probability 0 and are excluded from the rates. Null hosts and paths are treated as
    ordinary values. Labels with a null quality or id are ignored, and multiple labels for one id are averaged. If the
    labels cover only one class, scores depend on the rates alone; with no labels, every non-blank text is kept at the
    default threshold. Duplicate rows are preserved, and other columns are ignored.
    """
    scored = _score_documents(docs, labels, host, path, threshold, max_training_rows)
    return scored.select(
        "document.doc_id", "evidence", "host_rate", "path_rate", "probability", "keep"
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = 20_000,
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` flags as ``keep``, unchanged."""
    scored = _score_documents(docs, labels, host, path, threshold, max_training_rows)
    rejected = checkpoint_to_parquet(
        scored.filter("NOT keep").select("document").distinct()
    )
    return unnest_row(
        nest_row(docs, document=document_key()).join(
            broadcast_if_few_rows(rejected), "document", "left_anti"
        )
    )


def _score_documents(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float,
    max_training_rows: int,
) -> DataFrame:
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    featurized = _extract_features(docs, host, path).join(
        doc_labels, F.col("document.doc_id") == F.col("doc_id"), "left"
    )
    featurized = checkpoint_to_parquet(featurized.drop("doc_id"))
    non_blank = featurized.filter("features IS NOT NULL")
    with_rates = _with_site_rates(
        checkpoint_to_parquet(
            _classify_documents(
                non_blank, _fit_classifier(non_blank, max_training_rows)
            )
        )
    )
    log_odds = F.col("evidence") + F.log(F.col("path_rate") / (1 - F.col("path_rate")))
    scored = with_rates.withColumn("probability", _sigmoid(log_odds)).withColumn(
        "keep", F.col("probability") >= threshold
    )
    blank = featurized.filter("features IS NULL").selectExpr(
        "document", "0D AS probability", "false AS keep"
    )
    return scored.unionByName(blank, allowMissingColumns=True)


def _extract_features(docs: DataFrame, host: Column, path: Column) -> DataFrame:
    def featurize_partition(rows: Rows) -> Rows:
        compressor = zstandard.ZstdCompressor(level=1)
        return (
            (*keys, extract_text_features(text or b"", compressor))
            for *keys, text in rows
        )

    keyed = docs.select(
        document_key().alias("document"),
        F.xxhash64(host).alias("host"),
        F.xxhash64(F.xxhash64(host), path).alias("path"),
        F.col("text").cast("binary"),
    )
    return map_rows(
        ensure_min_parallelism(keyed),
        featurize_partition,
        f"{_KEY_SCHEMA}, features array<float>",
    )


def _fit_classifier(featurized: DataFrame, max_training_rows: int) -> TextClassifier:
    labelled = featurized.filter("label IS NOT NULL").orderBy(F.xxhash64("document"))
    sample = labelled.limit(max_training_rows).select("features", "label").toArrow()
    return TextClassifier.fit(
        _to_feature_matrix(sample["features"].combine_chunks()),
        sample["label"].to_numpy(),
    )


def _classify_documents(featurized: DataFrame, classifier: TextClassifier) -> DataFrame:
    """Add each document's ``evidence`` and its ``good`` score: the label if present, else the predicted probability."""

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = pa.array(
                classifier.evidence(_to_feature_matrix(batch["features"]))
            )
            yield batch.drop_columns("features").append_column("evidence", evidence)

    classified = featurized.mapInArrow(
        classify_batches, f"{_KEY_SCHEMA}, label double, evidence double"
    )
    soft_label = F.coalesce(
        "label", _sigmoid(F.col("evidence") + classifier.prior_log_odds)
    )
    return classified.withColumn("good", soft_label).drop("label")


def _with_site_rates(classified: DataFrame) -> DataFrame:
    """Compute the leave-one-out beta-binomial posterior means for each document's host and path."""
    path_stats = checkpoint_to_parquet(
        classified.groupBy("host", "path").agg(
            row_count().alias("n"), F.sum("good").alias("sum")
        )
    )
    host_stats = checkpoint_to_parquet(
        path_stats.groupBy("host").agg(
            F.sum("n").alias("host_n"), F.sum("sum").alias("host_sum")
        )
    )
    num_paths = path_stats.count()
    corpus_n, corpus_sum = host_stats.agg(F.sum("host_n"), F.sum("host_sum")).first()
    corpus_rate = F.lit(((corpus_sum or 0) + 1) / ((corpus_n or 0) + 2))

    host_n = F.col("host_n")
    host_sum = F.col("host_sum")
    soft_label = F.col("good")
    host_strength = _estimate_prior_strength(host_stats, host_sum, host_n, corpus_rate)
    site_stats = path_stats.join(
        broadcast_if_few_rows(host_stats, num_paths), "host"
    ).drop("host")
    host_rate = _posterior_mean(host_sum, host_n, corpus_rate, host_strength)
    path_strength = _estimate_prior_strength(
        site_stats.filter("n < host_n"), F.col("sum"), F.col("n"), host_rate
    )

    with_rates = classified.join(broadcast_if_few_rows(site_stats, num_paths), "path")
    with_rates = with_rates.withColumn(
        "host_rate",
        _posterior_mean(host_sum - soft_label, host_n - 1, corpus_rate, host_strength),
    )
    path_rate = _posterior_mean(
        F.col("sum") - soft_label, F.col("n") - 1, F.col("host_rate"), path_strength
    )
    return with_rates.select(
        "document", "evidence", "host_rate", path_rate.alias("path_rate")
    )


def _estimate_prior_strength(
    group_stats: DataFrame, successes: Column, n: Column, prior: Column
) -> float:
    """Estimate the prior's pseudo-count by the method of moments. More overdispersion gives a weaker prior."""
    dispersion = F.pow(successes - n * prior, 2) / (n * prior * (1 - prior))
    correlation = (
        group_stats.filter(n > 1)
        .agg(F.try_divide(F.sum(dispersion - 1), F.sum(n - 1)))
        .first()[0]
    )
    if not correlation or correlation < 0:
        return _MAX_STRENGTH
    return min(max(1 / correlation - 1, _MIN_STRENGTH), _MAX_STRENGTH)


def _posterior_mean(
    successes: Column, n: Column, prior: Column, strength: float
) -> Column:
    return (successes + prior * strength) / (n + strength)


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().astype(float).reshape(-1, FEATURE_COUNT)
