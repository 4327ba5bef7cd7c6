"""Weather normalisation of NO2, to isolate changes in emissions.

Log NO2 is regressed on wind, temperature and rain separately for each city. Readings are stratified by month,
weekday or weekend, and hour of day, so neither rush hours nor gradual emission trends confound the weather
effects. The fit needs only sums of products, which Spark aggregates on the map side.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.functions.times import is_weekend
from calima.learning.linear import log_transform, or_zero
from calima.measures import NO2, WEATHER_MEASURES
from calima.runtime import checkpoint

NORMALIZATION_MEASURES = (NO2, *WEATHER_MEASURES)

_WEATHER_FEATURES = ("wind", "warmth", "wet")
# Ridge penalty: keeps a coefficient near zero when its weather feature barely varies in a city.
_PENALTY = 1.0
_PLAUSIBLE_CELSIUS = (-90, 60)
_TREND_DAYS = 30


def normalize_no2(hourly: DataFrame, max_fitted_no2: float = 1000.0) -> DataFrame:
    """Return daily NO2 per city, both observed and normalised to the city's average weather.

    ``weather_effect`` is the difference, and ``trend_per_30_days`` is the slope of the city's normalised series.
    Negative values violate the range rule and are dropped. Readings above ``max_fitted_no2`` are included in the
    daily values but excluded from the fit; ``unfitted_hours`` counts them. Each reading is adjusted using its
    non-null weather features; ``weather_hours`` counts the readings adjusted for at least one.
    """
    readings = checkpoint(
        hourly.filter(F.col("no2") >= 0).select(
            "city",
            "ts",
            "day",
            "no2",
            log_transform("wind_kmh").alias("wind"),
            F.when(
                F.col("temp_c").between(*_PLAUSIBLE_CELSIUS), F.col("temp_c") / 10
            ).alias("warmth"),
            (F.col("rain_mm") > 0).cast("double").alias("wet"),
        )
    )
    effects = [
        F.col(f"{name}_effect") * (F.col(name) - F.col(f"{name}_usual"))
        for name in _WEATHER_FEATURES
    ]
    is_training = F.col("no2") <= max_fitted_no2
    daily = (
        readings.join(fit_weather_effects(readings.filter(is_training)), "city", "left")
        .groupBy("city", "day")
        .agg(
            row_count().alias("hours"),
            F.count(F.coalesce(*effects)).alias("weather_hours"),
            F.count_if(~is_training).alias("unfitted_hours"),
            F.avg("no2").alias("no2"),
            F.avg(F.col("no2") * F.exp(-sum(map(or_zero, effects)))).alias(
                "no2_normalized"
            ),
        )
    )
    slope = F.regr_slope("no2_normalized", F.unix_date("day")).over(
        Window.partitionBy("city")
    )
    return daily.withColumns(
        {
            "weather_effect": F.col("no2") - F.col("no2_normalized"),
            "trend_per_30_days": slope * _TREND_DAYS,
        }
    )


def fit_weather_effects(readings: DataFrame) -> DataFrame:
    """Return each weather feature's mean (``_usual``) and coefficient on log NO2 (``_effect``) per city."""
    examples = (
        readings.dropna().filter(F.col("no2") > 0).withColumn("target", F.log("no2"))
    )
    product_cols = {
        (x, y): f"{x}_{y}"
        for x, y in product(_WEATHER_FEATURES, (*_WEATHER_FEATURES, "target"))
    }
    strata = examples.groupBy(
        "city", F.trunc("day", "month"), is_weekend("day"), F.hour("ts")
    ).agg(
        row_count().alias("n"),
        *[F.sum(name).alias(name) for name in _WEATHER_FEATURES],
        *[
            (F.covar_pop(*sorted(pair)) * row_count()).alias(name)
            for pair, name in product_cols.items()
        ],
    )
    city_stats = strata.groupBy("city").agg(
        *[
            (F.sum(name) / F.sum("n")).alias(f"{name}_usual")
            for name in _WEATHER_FEATURES
        ],
        *[
            (F.sum(name) + (_PENALTY if x == y else 0.0)).alias(name)
            for (x, y), name in product_cols.items()
        ],
    )

    def determinant(solved_for: str | None = None) -> Column:
        """Compute a determinant for solving the three normal equations by Cramer's rule."""
        matrix = [
            [
                F.col(product_cols[x, "target" if y == solved_for else y])
                for y in _WEATHER_FEATURES
            ]
            for x in _WEATHER_FEATURES
        ]
        (a, b, c), (d, e, f), (g, h, i) = matrix
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    coefficients = {
        f"{name}_effect": F.try_divide(determinant(name), determinant())
        for name in _WEATHER_FEATURES
    }
    return city_stats.withColumns(coefficients).drop(*product_cols.values())
