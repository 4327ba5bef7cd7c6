"""The ordered city lists requested by download runs, and the city dimension built from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.operators.frames import allow_skew_split

_DETAIL_COLUMNS = ("lat", "lon", "note")


def validate_city_lists(run_cities: DataFrame) -> DataFrame:
    """Return the list length, null and duplicate name counts, and ``accepted`` flag for each run that has a list."""
    name_counts = run_cities.groupBy("run_id", "city").agg(row_count().alias("copies"))
    is_null_name = F.col("city").isNull()
    copies = F.col("copies")
    list_stats = name_counts.groupBy("run_id").agg(
        F.sum(copies).alias("listed"),
        F.sum(F.when(is_null_name, copies).otherwise(0)).alias("null_names"),
        F.count_if(~is_null_name & (copies > 1)).alias("repeated_names"),
    )
    return list_stats.withColumn(
        "accepted", (F.col("null_names") == 0) & (F.col("repeated_names") == 0)
    )


def validate_run_lists(runs: DataFrame, run_cities: DataFrame) -> DataFrame:
    """Return the :func:`validate_city_lists` result for every known run. Runs without a list are rejected."""
    return (
        runs.select("run_id")
        .join(validate_city_lists(run_cities), "run_id", "left")
        .fillna(0)
        .fillna(False)
    )


def with_item_index(run_cities: DataFrame, runs_with_response: DataFrame) -> DataFrame:
    """Filter the lists to ``runs_with_response`` and add ``item``, each city's zero-based index in the response.

    Only lists that fit in a response are indexed, which bounds the size of each window partition.
    """
    window = Window.partitionBy("run_id").orderBy("pos")
    city_lists = allow_skew_split(
        run_cities.join(runs_with_response, "run_id", "left_semi")
    )
    return city_lists.withColumn("item", F.row_number().over(window) - 1)


def get_latest_listings(runs: DataFrame, run_cities: DataFrame) -> DataFrame:
    """Return each non-null city's details and network from the most recent run that listed it."""
    listings = run_cities.dropna(subset="city").join(runs, "run_id")
    latest = F.max_by(
        F.struct(*_DETAIL_COLUMNS, "network_id"),
        F.struct("started_at", "run_id", "pos"),
    )
    return (
        listings.groupBy("city").agg(latest.alias("newest")).select("city", "newest.*")
    )


def upsert_cities(cities: DataFrame, listings: DataFrame) -> DataFrame:
    """Insert new cities and update changed details. Existing cities keep their network and are never deleted."""
    old, new = F.col("old"), F.col("new")
    existing = cities.select(
        "city", F.struct(*_DETAIL_COLUMNS).alias("old"), "network_id"
    )
    incoming = listings.select(
        "city",
        F.struct(*_DETAIL_COLUMNS).alias("new"),
        F.col("network_id").alias("listed_by"),
    )
    joined = existing.join(incoming, "city", "full")
    return joined.withColumn("details", F.coalesce(new, old)).select(
        "city",
        "details.*",
        F.coalesce("network_id", "listed_by").alias("network_id"),
        F.when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
        .alias("action"),
    )


def validate_city_key(cities: DataFrame) -> None:
    """Raise ``ValueError`` if any city name is null or duplicated."""
    name_counts = cities.groupBy("city").agg(row_count().alias("copies"))
    violation = name_counts.filter(
        F.col("city").isNull() | (F.col("copies") > 1)
    ).first()
    if violation is not None:
        raise ValueError(
            f"city names must be unique and not null, but {violation.city!r} occurs {violation.copies} time(s)"
        )
