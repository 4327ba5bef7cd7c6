"""Per-city pollution distributions by hour of day, AQI band and weather conditions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calima.functions.aggregates import correlation, has_multiple_values
from calima.functions.columns import row_count
from calima.functions.times import is_weekend
from calima.operators.gathering import repartition_by_keys
from calima.operators.histograms import percentile, with_cumulative_weights

# European Air Quality Index bands and their inclusive upper bounds.
AQI_BANDS = {
    "good": 20,
    "fair": 40,
    "moderate": 60,
    "poor": 80,
    "very_poor": 100,
    "extremely_poor": float("inf"),
}

# Wind classes and their exclusive upper bounds in km/h.
WIND_CLASSES = {"calm": 10, "moderate": 20, "strong": float("inf")}


def diurnal_profile(hourly: DataFrame, column: str = "no2") -> DataFrame:
    """Compute each city's mean by hour of day, separately for weekdays and weekends."""
    weekday_value = F.when(~is_weekend("day"), F.col(column))
    weekend_value = F.when(is_weekend("day"), F.col(column))
    return (
        hourly.dropna(subset=column)
        .groupBy("city", F.hour("ts").alias("hour_of_day"))
        .agg(
            F.count(weekday_value).alias("weekday_values"),
            F.count(weekend_value).alias("weekend_values"),
            F.avg(weekday_value).alias("weekday_mean"),
            F.avg(weekend_value).alias("weekend_mean"),
        )
    )


def percentiles(
    df: DataFrame, percents: tuple[int, ...] = (50, 90, 98), total: int | None = None
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles per city and variable from a histogram of the values.

    ``total`` is an optional upper bound on the row count, used to size partitions. Passing it avoids a count job.
    """
    keys = ["city", "variable"]
    partitioned = repartition_by_keys(
        df.select(*keys, "value"), keys, df.count() if total is None else total
    )
    histogram = with_cumulative_weights(
        partitioned.groupBy(*keys, "value").agg(row_count().alias("weight")), keys
    )
    percentile_cols = [percentile(percent).alias(f"p{percent}") for percent in percents]
    return histogram.groupBy(*keys).agg(F.max("total").alias("n"), *percentile_cols)


def aqi_band_hours(hourly: DataFrame) -> DataFrame:
    """Compute the count and share of each city's hours in each AQI band."""
    band = F.coalesce(
        *[F.when(F.col("eaqi") <= bound, name) for name, bound in AQI_BANDS.items()]
    )
    counts = (
        hourly.dropna(subset="eaqi")
        .groupBy("city", band.alias("band"))
        .agg(row_count().alias("hours"))
    )
    return counts.withColumn(
        "share", F.col("hours") / F.sum("hours").over(Window.partitionBy("city"))
    )


def pollution_by_weather(hourly: DataFrame) -> DataFrame:
    """Compute each city's mean pollution per wind class, separately for wet and dry hours."""
    wind_class = F.coalesce(
        *[
            F.when(F.col("wind_kmh") < bound, name)
            for name, bound in WIND_CLASSES.items()
        ]
    )
    return (
        hourly.dropna(subset=["pm10", "wind_kmh", "rain_mm"])
        .groupBy(
            "city", wind_class.alias("wind_class"), (F.col("rain_mm") > 0).alias("wet")
        )
        .agg(
            row_count().alias("hours"),
            *[F.avg(name).alias(f"{name}_mean") for name in ("pm10", "dust", "no2")],
        )
    )


def overall_correlation(
    daily: DataFrame, x: str = "dust", y: str = "pm10"
) -> DataFrame:
    """Return a single row with the number of complete ``(x, y)`` pairs and their correlation."""
    return daily.dropna(subset=[x, y]).agg(
        row_count().alias("n"), correlation(x, y).alias("r")
    )


def city_regressions(
    daily: DataFrame, x: str = "dust", y: str = "pm10", min_days: int = 3
) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x`` per city; too few days or a constant ``x`` gives nulls."""
    can_fit = (row_count() >= min_days) & has_multiple_values(x)
    return (
        daily.dropna(subset=[x, y])
        .groupBy("city")
        .agg(
            row_count().alias("n"),
            F.when(can_fit, F.regr_slope(y, x)).alias("slope"),
            F.when(can_fit, F.regr_intercept(y, x)).alias("intercept"),
            F.when(can_fit, correlation(x, y) ** 2).alias("r2"),
        )
    )
