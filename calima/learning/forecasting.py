"""Next-day PM10 forecasts: the concentration and the probability of exceeding the limit.

A single model is shared by all cities. Its features include each city's recent levels, so a new city gets
forecasts from its second day on.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calima.learning.linear import (
    clamp,
    fit_logistic,
    fit_median,
    log_transform,
    or_zero,
    with_missing_indicator,
)
from calima.measures import DUST, PM10, RAIN, WIND
from calima.operators.rollups import aggregate_daily_metrics
from calima.runtime import checkpoint

FORECAST_MEASURES = (PM10, DUST, WIND, RAIN)

# Dust levels change within hours, so evening readings predict the next day better than the daily mean does.
_EVENING_FROM_HOUR = 21
_BASELINE_DAYS = 28


def build_next_day_examples(hourly: DataFrame, held_out_days: int = 7) -> DataFrame:
    """Build one example per city-day, with the features known by the end of the previous day in ``before``.

    Both days must have PM10. Examples in the last ``held_out_days`` calendar days are flagged ``held_out`` and
    excluded from training.
    """
    valid_pm10 = F.when(
        F.col("pm10").between(PM10.min_valid, PM10.max_valid), F.col("pm10")
    )
    is_evening = F.hour("ts") >= _EVENING_FROM_HOUR
    extra_aggs = [
        F.avg(valid_pm10).alias("plausible_pm10"),
        F.avg(F.when(is_evening, valid_pm10)).alias("evening_pm10"),
        F.avg(F.when(is_evening, F.col("dust"))).alias("evening_dust"),
    ]
    daily = aggregate_daily_metrics(
        hourly, FORECAST_MEASURES, further=extra_aggs
    ).withColumns(
        {
            "level": F.coalesce("plausible_pm10", "pm10"),
            "day_number": F.unix_date("day"),
        }
    )
    city_window = Window.partitionBy("city").orderBy("day_number")
    baseline_window = city_window.rangeBetween(1 - _BASELINE_DAYS, Window.currentRow)
    features = daily.withColumns(
        {
            "usual_log": F.avg(log_transform("level")).over(baseline_window),
            "usual_dust_free_log": F.avg(
                log_transform(F.col("level") - F.col("dust"))
            ).over(baseline_window),
        }
    )
    previous = F.lag(F.struct(features.drop("city").columns)).over(city_window)
    city_days = checkpoint(
        features.select(
            "city", "day", "pm10", "pm10_over_who", previous.alias("before")
        )
    )
    has_consecutive_pm10 = (
        (F.datediff("day", "before.day") == 1)
        & F.col("pm10").isNotNull()
        & F.col("before.pm10").isNotNull()
    )
    age_days = F.datediff(city_days.agg(F.max("day")).scalar(), "day")
    return city_days.filter(has_consecutive_pm10).withColumn(
        "held_out", age_days < held_out_days
    )


def forecast_pm10(examples: DataFrame) -> DataFrame:
    """Predict PM10 for the held-out days using median regression on the day-over-day change."""
    previous_pm10 = _clamp_to_valid_range(F.col("before.level"))
    change = fit_median(
        examples.filter(~F.col("held_out")),
        _change_features(),
        _clamp_to_valid_range(F.col("pm10")) - previous_pm10,
    )
    return examples.filter("held_out").select(
        "city",
        "day",
        "pm10",
        F.col("before.pm10").alias("previous_pm10"),
        _clamp_to_valid_range(previous_pm10 + change).alias("predicted_pm10"),
    )


def breach_probabilities(examples: DataFrame) -> DataFrame:
    """Predict each held-out day's probability of exceeding the PM10 limit using logistic regression."""
    label = F.col("pm10_over_who")
    probability = fit_logistic(
        examples.filter(~F.col("held_out")), _exceedance_features(), label
    )
    return examples.filter("held_out").select(
        "city", "day", label.alias("over_limit"), probability.alias("probability")
    )


def _clamp_to_valid_range(concentration: Column) -> Column:
    return clamp(concentration, PM10.min_valid, PM10.max_valid)


def _change_features() -> list[Column]:
    """Build features that model PM10 as a mean-reverting, weather-dependent background plus evening dust."""
    previous = F.col("before")
    pm10 = _clamp_to_valid_range(previous["level"])
    dust = or_zero(_clamp_to_valid_range(previous["dust"]))
    baseline = _clamp_to_valid_range(
        F.expm1(F.coalesce(previous["usual_dust_free_log"], previous["usual_log"]))
    )
    dust_delta = or_zero(_clamp_to_valid_range(previous["evening_dust"]) - dust)
    weather_features = [
        F.lit(1.0),
        or_zero(log_transform(previous["rain_mm"])),
        *with_missing_indicator(log_transform(previous["wind_max_kmh"])),
    ]
    return [
        baseline - (pm10 - dust),
        dust,
        dust_delta,
        or_zero(previous["evening_pm10"] - pm10) - dust_delta,
        *[baseline * feature for feature in weather_features],
    ]


def _exceedance_features() -> list[Column]:
    previous = F.col("before")
    log_pm10 = log_transform(previous["level"])
    return [
        log_pm10,
        previous["usual_log"] - log_pm10,
        or_zero(previous["usual_dust_free_log"] - log_pm10),
        or_zero(log_transform(previous["evening_pm10"]) - log_pm10),
        or_zero(
            log_transform(previous["evening_dust"]) - log_transform(previous["dust"])
        ),
        or_zero(clamp(F.try_divide(previous["dust"], previous["level"]), 0.0, 1.0)),
        or_zero(log_transform(previous["rain_mm"])),
        *with_missing_indicator(log_transform(previous["wind_max_kmh"])),
    ]
