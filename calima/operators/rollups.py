"""Aggregate hourly values into daily metrics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calima.functions.decimals import exact, rounded
from calima.functions.times import is_weekend
from calima.measures import AIR, AIR_MEASURES, MEASURES, PM2_5, Measure
from calima.operators.frames import Keys, broadcast_if_small
from calima.operators.staging import measure_columns, stage_air, stage_measured

DAILY_STATISTICS = ("mean", "max", "sum")


def aggregate_daily_metrics(
    hourly: DataFrame,
    measures: Sequence[Measure] = MEASURES,
    by: Keys = (),
    further: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per city and day, with each measure's statistic to one decimal and its exceedance flag.

    Flags use the unrounded statistic, so 45.04 is reported as 45.0 but still exceeds a limit of 45.
    ``hours`` counts non-null PM2.5 values and is included only if PM2.5 is in ``measures``. Additional
    aggregate expressions in ``further`` are appended unchanged.
    """
    daily_measures = [measure for measure in measures if measure.daily_stat]
    hour_counts = [
        F.count(m.column).alias("hours") for m in measures if m.column == PM2_5.column
    ]
    metrics = [
        rounded(m.daily_stat, m.column).alias(m.daily_column) for m in daily_measures
    ]
    flags = [
        (exact(m.daily_stat, m.column) > m.daily_limit).alias(m.flag_column)
        for m in daily_measures
        if m.daily_limit is not None
    ]
    daily = hourly.groupBy(*by, "city", "day").agg(
        *hour_counts, *metrics, *flags, *further
    )
    return daily.withColumn("weekend", is_weekend("day"))


def aggregate_daily_from_readings(
    readings: DataFrame,
    measures: Sequence[Measure],
    by: Keys = (),
    further: Sequence[Column] = (),
) -> DataFrame:
    """Apply :func:`aggregate_daily_metrics` directly to deduplicated long-format readings."""
    return aggregate_daily_metrics(
        readings.select("*", *measure_columns(measures)), measures, by, further
    )


def aggregate_daily_air(raw_air: DataFrame) -> DataFrame:
    """Compute daily air metrics for every historical city-day with a reading, even a null one."""
    return aggregate_daily_metrics(stage_air(raw_air), AIR_MEASURES)


def aggregate_measured_days(
    raw_air: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Compute daily metrics for ``measures`` on historical days with a reading for at least one of them."""
    return aggregate_daily_metrics(stage_measured({AIR: raw_air}, measures), measures)


def aggregate_catalog_metrics(
    readings: DataFrame, catalog: DataFrame, within: Keys = ()
) -> DataFrame:
    """Compute long-format daily metrics for the variables and statistics listed in ``catalog``.

    The catalog is joined after hourly rows are reduced to daily rows. Readings already partitioned by ``day`` and
    the ``within`` columns are aggregated without a shuffle. Those columns must be constant within each city-day.
    """

    def build_stat_map(agg_fn: Callable[[str, str], Column]) -> Column:
        return F.create_map(
            *[
                expr
                for name in DAILY_STATISTICS
                for expr in (F.lit(name), agg_fn(name, "value"))
            ]
        )

    daily = readings.groupBy("source", "variable", "city", "day", *within).agg(
        F.count("value").alias("value_count"),
        build_stat_map(rounded).alias("rounded"),
        build_stat_map(exact).alias("exact"),
    )
    statistic = F.col("daily_stat")
    filtered_catalog = broadcast_if_small(
        catalog.filter(statistic.isin(*DAILY_STATISTICS))
    )
    return daily.join(filtered_catalog, ["source", "variable"]).select(
        "city",
        "day",
        "variable",
        "daily_stat",
        "value_count",
        F.col("rounded")[statistic].alias("daily_value"),
        (F.col("exact")[statistic] > F.col("daily_limit")).alias("over_limit"),
    )
