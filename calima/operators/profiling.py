"""Data profiling for the source feeds: exact statistics and single-pass sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.functions.decimals import finite_or_null, normalize_negative_zero
from calima.functions.times import to_day, to_epoch_seconds
from calima.operators.checks import find_duplicate_keys
from calima.operators.frames import allow_skew_split, with_group_aggregates
from calima.operators.gathering import repartition_by_keys
from calima.operators.staging import (
    READING_KEY,
    aggregate_variables,
    filter_valid_ts_rows,
    with_parsed_ts,
)
from calima.runtime import checkpoint

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The inverse of the rank error of the quantile sketch.
_QUANTILE_ACCURACY = 2000
# Frequent-item sketches are pre-merged in this many groups, so no task has to merge a sketch from every input split.
_MERGE_GROUPS = 64


def variable_profile(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute counts and min/max per source and variable, flagging variables missing from the catalog or the feed."""
    keys = ["source", "variable"]
    value = finite_or_null("value")
    per_city = (
        with_parsed_ts(raw)
        .groupBy(*keys, "city")
        .agg(
            row_count().alias("rows"),
            F.count(value).alias("values"),
            F.count("ts").alias("times"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
    )
    counts = {
        "row_count": F.sum("rows"),
        "city_count": row_count(),
        "missing_values": F.sum("rows") - F.sum("values"),
        "unreadable_ts": F.sum("rows") - F.sum("times"),
    }
    metrics = counts | {"min_value": F.min("least"), "max_value": F.max("greatest")}
    per_variable = per_city.groupBy(*keys).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    status = (
        F.when(F.col("catalogued").isNull(), "uncatalogued")
        .when(F.col("row_count").isNull(), "undelivered")
        .otherwise("known")
    )
    joined = per_variable.join(
        catalog.select(*keys, F.lit(True).alias("catalogued")), keys, "full"
    )
    return joined.select(*keys, status.alias("status"), *metrics).fillna(
        0, list(counts)
    )


def compute_control_totals(
    raw: DataFrame, source: str, total: int | None = None
) -> DataFrame:
    """Compute control totals per city and variable, used to verify that a copy of a source's raw rows is complete.

    ``total`` is an optional approximate row count, used to size partitions. Passing it avoids a count job.
    """

    def build_aggregates(value: Column) -> list[Column]:
        return [
            F.count(value).alias("values"),
            F.sum(F.abs(finite_or_null(value))).alias("abs_sum"),
        ]

    copies = F.col("copies")
    with_date = raw.select(
        *READING_KEY, "value", F.substring("ts", 1, 10).alias("date_text")
    )
    partitioned = repartition_by_keys(
        with_date,
        ["city", "date_text"],
        raw.count() if total is None else total,
        ["variable"],
    )
    return (
        aggregate_variables(
            partitioned, ["city", "date_text", "ts"], build_aggregates, source
        )
        .groupBy("city", "variable")
        .agg(
            F.sum(copies).alias("row_count"),
            F.sum(F.when(F.col("ts").isNull(), copies).otherwise(0)).alias("null_ts"),
            F.count("ts").alias("distinct_ts"),
            F.sum(copies - F.col("values")).alias("null_values"),
            F.sum("abs_sum").alias("abs_sum"),
        )
    )


def find_identical_series(
    hourly: DataFrame, column: str = "pm10", min_values: int = 24
) -> DataFrame:
    """Find groups of cities with identical time series for ``column``.

    An order-independent fingerprint narrows the search, and only cities that share one are compared in
    full. Grouping by the series itself avoids pairwise comparisons. A series has one value per
    timestamp, so its length depends on the time range and not on the number of redeliveries.
    """
    values = checkpoint(
        hourly.select(
            "city", "ts", normalize_negative_zero(column).alias(column)
        ).dropna()
    )
    keys = ["value_count", "digest"]
    fingerprints = (
        values.groupBy("city")
        .agg(
            row_count().alias("value_count"),
            F.bit_xor(F.xxhash64("ts", column)).alias("digest"),
        )
        .filter(F.col("value_count") >= min_values)
    )
    candidates = fingerprints.join(
        allow_skew_split(find_duplicate_keys(fingerprints, keys)), keys, "left_semi"
    )
    series = checkpoint(
        values.join(candidates, "city")
        .groupBy("city", "value_count")
        .agg(
            F.sort_array(F.collect_list(F.struct(to_epoch_seconds("ts"), column)))
            .cast("string")
            .alias("series")
        )
    )
    aggregates = [F.min("city").alias("group_city"), row_count().alias("group_size")]
    duplicates = with_group_aggregates(series, ["series"], aggregates, ["city"]).filter(
        F.col("group_size") > 1
    )
    return duplicates.select("city", "group_city", "group_size", "value_count")


def monthly_quantiles(
    raw: DataFrame, percents: tuple[int, ...] = (1, 50, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of the finite values per source, variable and month."""
    values = filter_valid_ts_rows(raw.filter(finite_or_null("value").isNotNull()))
    quantiles = F.percentile_approx(
        "value", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return values.groupBy(
        "source", "variable", F.trunc(to_day("ts"), "month").alias("month")
    ).agg(
        row_count().alias("n"),
        *[
            quantiles[index].alias(f"p{percent:02}")
            for index, percent in enumerate(percents)
        ],
    )


def daily_coverage(raw: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct cities and readings per day. The trailing count unions the daily HyperLogLog sketches."""
    daily_sketches = (
        filter_valid_ts_rows(raw)
        .groupBy(to_day("ts").alias("day"))
        .agg(
            row_count().alias("rows"),
            F.hll_sketch_agg(F.xxhash64("city"), _HLL_PRECISION).alias("cities"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.xxhash64(*READING_KEY), _HLL_PRECISION)
            ).alias("readings"),
        )
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("row_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("cities"))).alias(
                "city_estimate"
            ),
            F.max(F.when(is_same_day, F.col("readings"))).alias("reading_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("cities")).alias(
                f"city_{trailing_days}d_estimate"
            ),
        )
        .dropna(subset="row_count")
    )


def find_heavy_hitter_cities(
    raw: DataFrame, min_share: float = 0.02, tolerance: float = 0.01
) -> DataFrame:
    """Return every city with at least ``min_share`` of the rows, and none with less than ``min_share - tolerance``.

    The frequent-items sketch is sized to keep its count error below a quarter of the tolerance,
    regardless of the number of cities.
    """
    threshold = min_share - tolerance / 2
    capacity = F.lit(round(16 / tolerance))
    k = F.lit(round(2 / threshold))
    sketches = (
        raw.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.call_function("approx_top_k_accumulate", F.col("city"), capacity).alias(
                "sketch"
            ),
            row_count().alias("n"),
        )
    )
    # The sketch can't handle empty input. Unlike a global aggregate, grouping by a constant yields no row in that case.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), capacity).alias(
            "sketch"
        ),
        F.sum("n").alias("total_rows"),
    )
    top_k = merged.select(
        F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), k)),
        "total_rows",
    )
    heavy_hitters = top_k.filter(F.col("count") >= threshold * F.col("total_rows"))
    return heavy_hitters.select(
        F.col("item").alias("city"), F.col("count").alias("row_estimate"), "total_rows"
    )
