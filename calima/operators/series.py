"""Time series analyses per city.

All functions expect deduplicated input, with one row per city and timestamp. Those that accept sub-hourly
timestamps partition by time block (:class:`~calima.operators.lookback.LookbackWindow`). The others use only whole
hours or days, so a window partition holds at most 8,784 rows per year regardless of the city's raw data volume.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from calima.functions.aggregates import arg_max
from calima.functions.columns import row_count
from calima.functions.decimals import MILLION, to_millionths
from calima.functions.times import (
    HOURS_PER_DAY,
    day_session_key,
    day_to_epoch_hours,
    to_epoch_hours,
    from_epoch_hours,
    is_whole_hour,
    add_hours,
)
from calima.measures import PARTICLES, Measure
from calima.operators.frames import join_scope_values
from calima.operators.lookback import LookbackWindow


def compute_rolling_means(
    hourly: DataFrame, measures: Sequence[Measure] = PARTICLES, hours: int = 24
) -> DataFrame:
    """Compute the rolling count and mean over the trailing ``hours``, and flag means above the daily limit."""
    lookback = LookbackWindow(hours)
    counts = {
        f"{m.column}_values": F.count(m.column).over(lookback.trailing)
        for m in measures
    }
    totals = {
        f"{m.column}_total": F.sum(to_millionths(m.column)).over(lookback.trailing)
        for m in measures
    }
    means = {m: _mean(f"{m.column}_total", f"{m.column}_values") for m in measures}
    return lookback.with_columns(hourly, counts | totals).select(
        "city",
        "ts",
        *counts,
        *[mean.alias(f"{m.column}_{hours}h") for m, mean in means.items()],
        *[
            (mean > m.daily_limit).alias(f"{m.column}_over")
            for m, mean in means.items()
        ],
    )


def compute_daily_max_rolling_mean(
    hourly: DataFrame, column: str = "o3", hours: int = 8, min_values: int = 6
) -> DataFrame:
    """Return the maximum rolling mean per city-day, among windows ending that day with at least ``min_values`` values."""
    lookback = LookbackWindow(hours)
    windows = lookback.with_columns(
        hourly.dropna(subset=column),
        {
            "values": F.count(column).over(lookback.trailing),
            "total": F.sum(to_millionths(column)).over(lookback.trailing),
        },
    )
    valid_windows = windows.filter(F.col("values") >= min_values).withColumn(
        "mean", _mean("total", "values")
    )
    return valid_windows.groupBy("city", "day").agg(
        row_count().alias("windows"),
        F.max("mean").alias(f"{column}_{hours}h_max"),
        arg_max("ts", "mean").alias("peak_end"),
    )


def forward_fill(
    hourly: DataFrame, time_columns: Mapping[str, str], max_age_hours: int = 3
) -> DataFrame:
    """Forward-fill nulls with values at most ``max_age_hours`` old, using a window instead of an as-of join.

    ``time_columns`` maps each column to fill to the name of a new column that records when its value was measured.
    """
    lookback = LookbackWindow(max_age_hours)
    cutoff_ts = add_hours("ts", F.lit(-max_age_hours))
    filled_cols, unexpired_cols = {}, {}
    for value_col, time_col in time_columns.items():
        filled_cols[value_col] = F.last(value_col, ignorenulls=True).over(
            lookback.running
        )
        filled_cols[time_col] = F.max(
            F.when(F.col(value_col).isNotNull(), F.col("ts"))
        ).over(lookback.running)
        unexpired_cols |= {
            name: F.when(F.col(time_col) >= cutoff_ts, F.col(name))
            for name in (value_col, time_col)
        }
    return lookback.with_columns(hourly, filled_cols).withColumns(unexpired_cols)


def fill_short_gaps(readings: DataFrame, max_missing_hours: int = 3) -> DataFrame:
    """Return the whole-hour values of each series, linearly interpolating gaps of up to ``max_missing_hours``."""
    window = Window.partitionBy("city", "variable").orderBy("hour")
    spans = _filter_whole_hours(readings).withColumns(
        {
            "span": F.lead("hour").over(window) - F.col("hour"),
            "next_value": F.lead("value").over(window),
        }
    )
    span = F.col("span")
    step = F.col("step")
    value = F.col("value")
    hours_to_fill = F.when(span <= max_missing_hours + 1, span - 1).otherwise(0)
    return spans.withColumn(
        "step", F.explode(F.sequence(F.lit(0), hours_to_fill))
    ).select(
        "city",
        "variable",
        from_epoch_hours(F.col("hour") + step).alias("ts"),
        F.when(step == 0, value)
        .otherwise(value + (F.col("next_value") - value) * step / span)
        .alias("value"),
        (step > 0).alias("filled"),
    )


def find_stuck_runs(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of consecutive whole hours with a constant value. Zeros are valid levels, so they are not flagged."""
    window = Window.partitionBy("city", "variable").orderBy("hour")
    flagged = _filter_whole_hours(readings.filter(F.col("value") != 0)).withColumns(
        {
            "continues": _equals_lagged_value(1, window),
            "is_continued": _equals_lagged_value(-1, window),
        }
    )
    # Keep only the first and last hour of each run, so the row before a run's end is its start.
    boundaries = flagged.filter(F.col("continues") != F.col("is_continued")).withColumn(
        "first", F.lag("hour").over(window)
    )
    run_length = F.col("hour") - F.col("first") + 1
    return boundaries.filter(F.col("continues") & (run_length >= min_hours)).select(
        "city",
        "variable",
        from_epoch_hours("first").alias("start_ts"),
        from_epoch_hours("hour").alias("end_ts"),
        run_length.alias("hours"),
        "value",
    )


def missing_hour_gaps(
    hourly: DataFrame, period: DataFrame, column: str = "pm2_5"
) -> DataFrame:
    """Find each city's runs of whole hours with no value, within the single-row ``period``.

    Gaps are derived from consecutive non-null values, which avoids generating a row per missing hour.
    ``absent_hours`` counts the hours in a gap that have no row at all, as opposed to a null value.
    """
    # Group sub-hourly timestamps under a null hour so that cities with no whole-hour rows are retained.
    city_hours = hourly.groupBy(
        "city", F.when(is_whole_hour("ts"), to_epoch_hours("ts")).alias("hour")
    ).agg((F.count(column) > 0).alias("has_value"))
    hour, null_count = F.col("hour"), F.col("blanks")
    has_value = hour.isNotNull() & F.col("has_value")
    has_null_value = hour.isNotNull() & ~F.col("has_value")
    window = Window.partitionBy("city").orderBy("hour")
    running_counts = city_hours.withColumns(
        {
            "blanks": F.count_if(has_null_value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "is_last": F.lead("city").over(window).isNull(),
        }
    )
    # A gap's exclusive end is the next hour with a value, or the first hour after the period.
    end_hours = F.array(
        F.when(has_value, hour),
        F.when(F.col("is_last"), day_to_epoch_hours("last_day") + HOURS_PER_DAY),
    )
    boundaries = (
        join_scope_values(running_counts, period)
        .withColumn("hour", F.explode(end_hours))
        .dropna(subset="hour")
    )
    gaps = boundaries.withColumns(
        {
            "start": F.coalesce(
                F.lag("hour").over(window) + 1, day_to_epoch_hours("first_day")
            ),
            "blanks": null_count - F.lag("blanks", default=0).over(window),
        }
    )
    gap_length = hour - F.col("start")
    return gaps.filter(gap_length > 0).select(
        "city",
        from_epoch_hours("start").alias("gap_start"),
        from_epoch_hours(hour - 1).alias("gap_end"),
        gap_length.alias("missing_hours"),
        (gap_length - null_count).alias("absent_hours"),
    )


def find_exceedance_streaks(daily: DataFrame) -> DataFrame:
    """Find each city's runs of consecutive days over the PM10 limit and flag its longest run."""
    streaks = (
        daily.filter("pm10_over_who")
        .groupBy("city", day_session_key("day", max_step_days=1))
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            row_count().alias("days"),
            F.max("pm10").alias("peak_pm10"),
        )
    )
    rank_window = Window.partitionBy("city").orderBy(F.col("days").desc(), "start_day")
    return streaks.withColumn("longest", F.row_number().over(rank_window) == 1).drop(
        "chain"
    )


def _filter_whole_hours(readings: DataFrame) -> DataFrame:
    return (
        readings.filter(is_whole_hour("ts"))
        .withColumn("hour", to_epoch_hours("ts"))
        .drop("ts")
    )


def _equals_lagged_value(lag_hours: int, window: WindowSpec) -> Column:
    """Check whether the current value equals the value exactly ``lag_hours`` earlier."""
    same_value = F.lag("value", lag_hours).over(window).eqNullSafe(F.col("value"))
    return same_value & (
        F.lag("hour", lag_hours).over(window) == F.col("hour") - lag_hours
    )


def _mean(millionths_sum_col: str, count_col: str) -> Column:
    return F.try_divide(millionths_sum_col, F.col(count_col) * MILLION)
