"""Individual data quality checks. A comparison with null never counts as a violation."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import any_of, row_count
from calima.functions.times import HOURS_PER_DAY, day_literal, to_day
from calima.measures import AIR, POLLUTANTS, Measure
from calima.operators.frames import (
    Keys,
    broadcast_if_small,
    join_days,
    union_by_name,
    join_scope_values,
)
from calima.operators.staging import (
    READING_KEY,
    aggregate_variables,
    drop_latest_day,
    filter_valid_ts_rows,
    parse_raw_rows,
)
from calima.runtime import checkpoint

MIN_COMPLETENESS = 0.9
MAX_AGE_DAYS = 3


def city_coverage(raw: DataFrame, cities: DataFrame, by: Keys = ()) -> DataFrame:
    """Compare the received and expected city counts per scope, and count missing and unknown cities."""
    combined = union_by_name(
        [
            raw.select(
                *by, "city", F.lit(True).alias("found"), F.lit(False).alias("listed")
            ),
            cities.select(
                *by, "city", F.lit(False).alias("found"), F.lit(True).alias("listed")
            ),
        ]
    )
    city_flags = combined.groupBy(*by, "city").agg(
        F.max("found").alias("found"), F.max("listed").alias("listed")
    )
    found, listed = F.col("found"), F.col("listed")
    return city_flags.groupBy(*by).agg(
        F.count_if(listed).alias("expected"),
        F.count_if(found).alias("found"),
        (F.count_if(found) == F.count_if(listed)).alias("passed"),
        F.count_if(~found).alias("missing"),
        F.count_if(~listed).alias("unknown"),
    )


def find_duplicate_keys(df: DataFrame, keys: Keys) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``copies``."""
    return (
        df.groupBy(*keys).agg(row_count().alias("copies")).filter(F.col("copies") > 1)
    )


def find_duplicate_readings(raw: DataFrame, source: str = AIR) -> DataFrame:
    """Return duplicate readings with the distinct count, min and max of their finite values.

    Duplicates nearly always agree, so the distinct count can usually be inferred from the min and max. Only
    readings with three or more copies that disagree are joined back to the raw rows for an exact count.
    """

    def min_max_aggs(value: Column) -> list[Column]:
        return [F.min(value).alias("min_value"), F.max(value).alias("max_value")]

    readings = parse_raw_rows(raw)
    key = list(READING_KEY)
    min_value = F.col("min_value")
    max_value = F.col("max_value")
    duplicates = checkpoint(
        aggregate_variables(readings, ["city", "ts"], min_max_aggs, source).filter(
            F.col("copies") > 1
        )
    )
    ambiguous_keys = broadcast_if_small(
        duplicates.filter((F.col("copies") > 2) & (min_value < max_value)).select(key)
    )
    # The optimizer pushes the join below the distinct exactly when it is a broadcast, so raw rows never shuffle.
    values = (
        readings.select(*key, "value").distinct().join(ambiguous_keys, key, "left_semi")
    )
    distinct_counts = values.groupBy(key).agg(F.count("value").alias("counted"))
    inferred_count = (
        F.when(min_value < max_value, 2).when(min_value == max_value, 1).otherwise(0)
    )
    return duplicates.join(distinct_counts, key, "left").select(
        *key,
        "copies",
        F.coalesce("counted", inferred_count).alias("distinct_values"),
        min_value,
        max_value,
    )


def is_out_of_range(measures: Sequence[Measure] = POLLUTANTS) -> Column:
    """Return whether an hourly row has a value strictly outside its measure's valid range. Never null."""
    too_low = [
        F.col(m.column) < m.min_valid for m in measures if m.min_valid is not None
    ]
    too_high = [
        F.col(m.column) > m.max_valid for m in measures if m.max_valid is not None
    ]
    return F.when(any_of(too_low + too_high), True).otherwise(False)


def find_out_of_range_hours(
    hourly: DataFrame, measures: Sequence[Measure] = POLLUTANTS
) -> DataFrame:
    return hourly.filter(is_out_of_range(measures))


def find_part_exceeding_total(
    hourly: DataFrame,
    part_col: str = "pm2_5",
    total_col: str = "pm10",
    tolerance: float = 1.0,
) -> DataFrame:
    """Return the hourly rows where ``part_col`` exceeds ``total_col`` by more than ``tolerance``."""
    return hourly.filter(F.col(part_col) > F.col(total_col) + tolerance)


def is_complete(
    value_count: Column, hour_count: Column, min_ratio: float = MIN_COMPLETENESS
) -> Column:
    """Return whether ``value_count / hour_count`` reaches ``min_ratio``, using decimals so the boundary passes."""
    return value_count >= hour_count * F.lit(Decimal(str(min_ratio)))


def compute_completeness(
    hourly: DataFrame,
    by: Keys = (),
    column: str = "pm2_5",
    min_ratio: float = MIN_COMPLETENESS,
) -> DataFrame:
    """Compute the fraction of each city's hourly rows with a non-null value. Hours without a row are ignored."""
    return hourly.groupBy(*by, "city").agg(
        row_count().alias("hour_rows"),
        F.count(column).alias(f"{column}_values"),
        (F.count(column) / row_count()).alias("share"),
        is_complete(F.count(column), row_count(), min_ratio).alias("passed"),
    )


def with_staleness(
    latest_days: DataFrame, today: Column, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Add ``age_days`` (days since ``last_day``) and a ``stale`` flag."""
    age = F.datediff(today, "last_day")
    return latest_days.withColumns({"age_days": age, "stale": age > max_age_days})


def get_latest_days(df: DataFrame, keys: Keys = ()) -> DataFrame:
    return df.groupBy(*keys).agg(F.max("day").alias("last_day"))


def check_city_freshness(
    raw_air: DataFrame, today: date, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Return each city's latest day before the forecast day, with its age and city- and table-level staleness."""
    days = (
        filter_valid_ts_rows(raw_air)
        .groupBy("city", to_day("ts"))
        .agg(to_day(F.max("ts")).alias("day"))
    )
    cities = checkpoint(
        with_staleness(
            get_latest_days(drop_latest_day(days, raw_air), ["city"]),
            day_literal(today),
            max_age_days,
        )
    )
    return join_scope_values(cities, cities.agg(F.every("stale").alias("table_stale")))


def find_partial_days(
    daily: DataFrame, by: Keys = (), expected_hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Return city-days whose PM2.5 value count is neither 0 nor ``expected_hours``, except each scope's first day."""
    first_day = daily.groupBy(*by).agg(F.min("day").alias("day"))
    partial_days = daily.filter(~F.col("hours").isin(0, expected_hours))
    return join_days(partial_days, first_day, "left_anti", by).select(
        *by, "city", "day", "hours"
    )
