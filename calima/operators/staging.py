"""Parse and deduplicate raw long-format readings, and pivot them to one row per city and hour.

Raw rows are ``(city, ts, variable, value)``, with ``ts`` as an unparsed string. Duplicate readings resolve to the
greatest finite value. When pivoting, map-side partial aggregation removes duplicates, so a heavily duplicated
city causes no skew after the first shuffle. Long-format readings are repartitioned by day first, which spreads
such a city across partitions and bounds the size of each deduplication task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import prevent_inlining, row_count
from calima.functions.decimals import finite_or_null
from calima.functions.times import to_day, parse_ts
from calima.measures import AIR, AIR_MEASURES, MEASURES, Measure
from calima.operators.frames import Keys, join_days, union_by_name, union_sources
from calima.operators.gathering import DAY_SLICE_KEYS, DaySizes, repartition_by_day

READING_KEY = ("city", "ts", "variable")


def with_parsed_ts(raw: DataFrame) -> DataFrame:
    """Parse ``ts`` as a timestamp, setting it to null if parsing fails."""
    return raw.withColumn("ts", prevent_inlining(parse_ts("ts")))


def filter_valid_ts_rows(raw: DataFrame) -> DataFrame:
    return with_parsed_ts(raw).filter(F.col("ts").isNotNull())


def filter_invalid_ts_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows rejected by :func:`filter_valid_ts_rows`, with an added ``reason`` column."""
    return raw.filter(parse_ts("ts").isNull()).withColumn(
        "reason", F.lit("unreadable_ts")
    )


def filter_variables(raw: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    return raw.filter(
        F.col("variable").isin([measure.variable for measure in measures])
    )


def get_reported_days(raw: DataFrame, by: Keys = ()) -> DataFrame:
    """Return the day of each distinct valid ``ts`` string. Reads only ``ts`` and ``by``, and parses each string once."""
    # Making the parse depend on an aggregate result stops the optimizer from pushing it below the groupBy.
    distinct_ts = raw.groupBy(*by, "ts").agg(row_count().alias("copies"))
    return distinct_ts.select(
        *by, F.when(F.col("copies") > 0, to_day(parse_ts("ts"))).alias("day")
    ).dropna(subset="day")


def get_latest_day(raw: DataFrame, by: Keys = ()) -> DataFrame:
    """Return each scope's forecast day: the latest day with a reading, regardless of the current date."""
    return get_reported_days(raw, by).groupBy(*by).agg(F.max("day").alias("day"))


def drop_latest_day(df: DataFrame, raw_air: DataFrame, by: Keys = ()) -> DataFrame:
    """Exclude rows that fall on the air table's forecast day."""
    return join_days(df, get_latest_day(raw_air, by), "left_anti", by).select(
        df.columns
    )


def get_historical_date_range(raw_air: DataFrame) -> DataFrame:
    """Return a single row with the first and last days that have readings, excluding the forecast day."""
    days = drop_latest_day(get_reported_days(raw_air), raw_air)
    return days.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def aggregate_variables(
    df: DataFrame,
    keys: Keys,
    agg_fn: Callable[[Column], Sequence[Column]],
    source: str = AIR,
) -> DataFrame:
    """Compute the row count (``copies``) and ``agg_fn`` aggregates of long-format rows by ``keys`` and ``variable``.

    The source's known variables are aggregated as one wide row per key and then unpivoted, which leaves several
    times fewer groups to hash and shuffle. Each unknown variable forms its own group.
    """
    known_variables = [
        measure.variable for measure in MEASURES if measure.source == source
    ]
    slot = F.col("slot")
    position = F.array_position(
        F.lit(known_variables).cast("array<string>"), F.col("variable")
    )
    indexed = df.withColumn("slot", F.coalesce(position, F.lit(0)))
    entries = [
        F.struct(
            name.alias("variable"),
            F.count_if(slot == index).alias("copies"),
            *agg_fn(F.when(slot == index, F.col("value"))),
        )
        for index, name in enumerate([F.col("unusual"), *map(F.lit, known_variables)])
    ]
    grouped = indexed.groupBy(
        *keys, F.when(slot == 0, F.col("variable")).alias("unusual")
    )
    return (
        grouped.agg(F.array(*entries).alias("entries"))
        .select(*keys, F.inline("entries"))
        .filter(F.col("copies") > 0)
    )


def parse_raw_rows(raw: DataFrame) -> DataFrame:
    """Parse ``ts``, drop rows where it is invalid, replace non-finite values with null and add ``day``."""
    return filter_valid_ts_rows(raw).withColumns(
        {"value": finite_or_null("value"), "day": to_day("ts")}
    )


def parse_and_repartition_by_day(raw: DataFrame) -> DataFrame:
    """Apply :func:`parse_raw_rows` and repartition by day slice. Day sizes use the ``ts`` prefix to avoid parsing."""
    day_sizes = DaySizes.of(raw.select(F.substring("ts", 1, 10).alias("day")))
    return repartition_by_day(
        parse_raw_rows(raw.select(*READING_KEY, "value")),
        day_sizes,
        shared=["variable"],
    )


def deduplicate_readings(
    raw: DataFrame, source: str = AIR, *, keep_slice: bool = False
) -> DataFrame:
    """Return one row per reading with its ``value``, raw row count (``copies``) and ``day``, partitioned by day.

    ``keep_slice`` retains the ``slice`` of each city-day, so grouping by it and ``day`` needs no further shuffle.
    """
    keys = [*DAY_SLICE_KEYS, "city", "ts"]
    readings = aggregate_variables(
        parse_and_repartition_by_day(raw),
        keys,
        lambda value: [F.max(value).alias("value")],
        source,
    )
    partition_cols = DAY_SLICE_KEYS if keep_slice else [to_day("ts").alias("day")]
    return readings.select(*READING_KEY, "value", "copies", *partition_cols)


def deduplicate_sources(
    raw: Mapping[str, DataFrame], *, keep_slice: bool = False
) -> DataFrame:
    """Apply :func:`deduplicate_readings` to each source and union the results."""
    deduplicated = {
        source: deduplicate_readings(df, source, keep_slice=keep_slice)
        for source, df in raw.items()
    }
    return union_sources(deduplicated)


def measure_columns(measures: Sequence[Measure]) -> list[Column]:
    """Return one column per measure, holding ``value`` where ``variable`` matches and null otherwise."""
    return [
        F.when(F.col("variable") == m.variable, F.col("value")).alias(m.column)
        for m in measures
    ]


def pivot_readings(
    raw: Mapping[str, DataFrame], measures: Sequence[Measure], by: Keys = ()
) -> DataFrame:
    """Pivot all sources to one row per city and timestamp, with a column per measure and a ``has_air`` flag.

    Aggregating the union of the sources pivots and aligns them in one shuffle, with no join.
    """
    sparse = union_by_name(
        parse_raw_rows(df).select(
            *by,
            "city",
            "ts",
            F.lit(source == AIR).alias("has_air"),
            *measure_columns(
                [measure for measure in measures if measure.source == source]
            ),
        )
        for source, df in raw.items()
    )
    columns = [*(measure.column for measure in measures), "has_air"]
    return sparse.groupBy(*by, "city", "ts").agg(
        _group_day(), *[F.max(name).alias(name) for name in columns]
    )


def stage_hourly(
    raw: Mapping[str, DataFrame], measures: Sequence[Measure] = MEASURES, by: Keys = ()
) -> DataFrame:
    """Return one row per city and historical timestamp with an air reading, plus the weather at that exact timestamp."""
    hourly = pivot_readings(raw, measures, by).filter("has_air").drop("has_air")
    return drop_latest_day(hourly, raw[AIR], by)


def stage_air(
    raw_air: DataFrame, measures: Sequence[Measure] = AIR_MEASURES
) -> DataFrame:
    """Apply :func:`stage_hourly` to the air source only."""
    return stage_hourly({AIR: raw_air}, measures)


def stage_measured(
    raw: Mapping[str, DataFrame], measures: Sequence[Measure]
) -> DataFrame:
    """Pivot the timestamps at which any source has a reading for one of ``measures``, excluding the forecast day.

    Cheaper than :func:`stage_hourly` when hours without these variables are not needed, because the
    variable filter is pushed down to the scan.
    """
    filtered_sources = {
        source: filter_variables(df, measures) for source, df in raw.items()
    }
    hourly = pivot_readings(filtered_sources, measures).drop("has_air")
    return drop_latest_day(hourly, raw[AIR])


def get_historical_values(raw_air: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """The non-null past values of ``measures`` as long rows ``(city, ts, variable, value)``.

    They collapse as one wide row per hour and are only then unpivoted.
    """
    sparse = parse_and_repartition_by_day(filter_variables(raw_air, measures)).select(
        "*", *measure_columns(measures)
    )
    max_exprs = [F.max(measure.column).alias(measure.column) for measure in measures]
    hourly = drop_latest_day(
        sparse.groupBy(*DAY_SLICE_KEYS, "city", "ts").agg(*max_exprs), raw_air
    )
    value_cols = [F.col(measure.column).alias(measure.variable) for measure in measures]
    return hourly.unpivot(["city", "ts"], value_cols, "variable", "value").dropna(
        subset="value"
    )


def _group_day() -> Column:
    """Derive ``day`` as an aggregate over rows that share a ``ts``.

    Using an aggregate stops :func:`drop_latest_day` from being pushed below the shuffle, so the main scan
    runs concurrently with the forecast day lookup instead of waiting for it.
    """
    return to_day(F.max("ts")).alias("day")
