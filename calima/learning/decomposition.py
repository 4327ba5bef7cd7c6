"""Two-way fixed effects model of daily PM10: a level per day plus an offset per city, fitted by least squares.

A city's optimal offset is its mean residual. Substituting it leaves a linear system with one unknown per
day, solved by the conjugate gradient method. The driver holds only vectors with one entry per calendar day;
each matrix-vector product is a Spark job over the cities' distinct date coverage patterns.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.functions.decimals import finite_or_null
from calima.operators.frames import join_days
from calima.runtime import checkpoint, create_local_df

_TOLERANCE = 1e-12


def fit_day_and_city_effects(daily: DataFrame) -> DataFrame:
    """Add ``day_level`` and ``expected_pm10`` (day level plus city offset) to each city-day with PM10.

    Offsets sum to zero within each connected component of cities linked by shared days. The initial guess meets
    this constraint and the preconditioned steps preserve it, so the components never have to be computed.
    """
    city_window = Window.partitionBy("city")
    pm10 = F.col("pm10")
    city_days = checkpoint(
        daily.select("city", "day", finite_or_null(pm10).alias("pm10"))
        .dropna()
        .withColumns(
            {
                "share": 1 / row_count().over(city_window),
                "excess": pm10 - F.avg(pm10).over(city_window),
            }
        )
    )
    sums = [row_count(), F.sum("share"), F.sum(pm10 * F.col("share")), F.sum("excess")]
    day_sums = city_days.groupBy("day").agg(*sums).collect()
    day_indexes = create_local_df(
        daily.sparkSession,
        enumerate(row.day for row in day_sums),
        "index int, day date",
    )
    indexed = join_days(city_days, day_indexes, "inner")
    levels = _solve_day_levels(
        indexed,
        np.array([row[1:] for row in day_sums], dtype=float).reshape(-1, len(sums)),
    )
    level = F.col("day_level")
    return indexed.withColumn(
        "day_level", _array_literal(levels)[F.col("index")]
    ).select(
        "city",
        "day",
        "pm10",
        level,
        (level + F.avg(pm10 - level).over(city_window)).alias("expected_pm10"),
    )


def _solve_day_levels(city_days: DataFrame, day_sums: np.ndarray) -> np.ndarray:
    counts, weights, weighted_sums, demeaned_sums = day_sums.T
    coverage = city_days.groupBy("city").agg(
        F.sort_array(F.collect_list("index")).alias("days")
    )
    patterns = checkpoint(coverage.groupBy("days").count())
    initial_guess = weighted_sums / weights
    scale = np.abs([*initial_guess, *(demeaned_sums / counts), 1.0]).max()
    return scale * _conjugate_gradients(
        multiply=lambda vector: counts * vector
        - _sum_city_means_by_day(patterns, vector),
        target=demeaned_sums / scale,
        start=initial_guess / scale,
        preconditioner=weights,
        tolerance=_TOLERANCE * counts,
    )


def _sum_city_means_by_day(patterns: DataFrame, vector: np.ndarray) -> np.ndarray:
    """Average ``vector`` over each city's days, then sum those means over the cities observed on each day."""
    values = _array_literal(vector)
    mean = F.aggregate(
        "days", F.lit(0.0), lambda acc, index: acc + values[index]
    ) / F.size("days")
    exploded = patterns.withColumn("total", mean * F.col("count")).select(
        F.explode("days").alias("index"), "total"
    )
    return np.array(
        [total for _, total in sorted(exploded.groupBy("index").sum("total").collect())]
    )


def _conjugate_gradients(
    multiply: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    start: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: np.ndarray,
) -> np.ndarray:
    solution = start
    residual = target - multiply(start)
    direction = residual / preconditioner
    # Exact arithmetic needs at most one iteration per unknown; the extra iterations allow for rounding error.
    for _ in range(10 * len(target) + 1):
        if (np.abs(residual) <= tolerance).all():
            return solution
        matvec = multiply(direction)
        residual_dot = residual @ (residual / preconditioner)
        step_size = residual_dot / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        direction = (
            residual / preconditioner
            + residual @ (residual / preconditioner) / residual_dot * direction
        )
    raise ArithmeticError("the day levels did not converge")


def _array_literal(vector: np.ndarray) -> Column:
    """Build an array literal as a single expression; ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(vector.tolist())), "array<double>")
