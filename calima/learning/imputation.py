"""Imputation of missing PM2.5 values from the other measures of the same hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.learning.linear import (
    clamp,
    fit_ridge,
    log_transform,
    or_zero,
    with_missing_indicator,
)
from calima.measures import DUST, NO2, PM2_5, PM10, WIND
from calima.runtime import checkpoint

IMPUTATION_MEASURES = (PM2_5, PM10, NO2, DUST, WIND)

# Shrinkage strength: a city's correction gets half weight at this many training hours.
_PRIOR_HOURS = 24


def impute_pm2_5(hourly: DataFrame, held_out_every: int = 5) -> DataFrame:
    """Estimate PM2.5 for hours with valid PM10 where PM2.5 is ``missing`` or ``held_out`` for evaluation.

    A pooled regression over all cities learns how the fine fraction of PM10 falls as the dust fraction rises. Each
    city's mean residual, shrunk towards zero, is then added, so a city with no PM2.5 data still gets estimates.
    """
    role = (
        F.when(F.col("pm2_5").isNull(), "missing")
        .when(F.dayofmonth("day") % held_out_every == 0, "held_out")
        .otherwise("training")
    )
    readings = checkpoint(
        hourly.filter(F.col("pm10").between(PM10.min_valid, PM10.max_valid))
        .withColumn(
            "pm2_5",
            F.when(
                F.col("pm2_5").between(PM2_5.min_valid, PM2_5.max_valid), F.col("pm2_5")
            ),
        )
        .withColumn("role", role)
    )
    is_training = F.col("role") == "training"
    target = log_transform("pm2_5")
    pooled_prediction = fit_ridge(
        readings.filter(is_training), _imputation_features(), target
    )
    correction = F.sum(target - pooled_prediction) / (row_count() + _PRIOR_HOURS)
    city_corrections = (
        readings.filter(is_training).groupBy("city").agg(correction.alias("own"))
    )
    estimate = clamp(
        F.expm1(pooled_prediction + or_zero(F.col("own"))),
        PM2_5.min_valid,
        PM2_5.max_valid,
    )
    rows_to_impute = readings.filter(~is_training).join(
        city_corrections, "city", "left"
    )
    return rows_to_impute.select(
        "city", "ts", "role", "pm2_5", estimate.alias("estimate")
    )


def _imputation_features() -> list[Column]:
    dust_fraction = clamp(F.try_divide("dust", "pm10"), 0.0, 1.0)
    return [
        log_transform("pm10"),
        *with_missing_indicator(dust_fraction),
        or_zero(dust_fraction * dust_fraction),
        *with_missing_indicator(log_transform("no2")),
        *with_missing_indicator(log_transform("wind_kmh")),
    ]
