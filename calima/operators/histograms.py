"""Exact order statistics from rows of ``value`` and ``weight``.

Unlike the ``percentile`` aggregate, this never holds a group's values in memory: they pass through a
sort, which can spill.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calima.operators.frames import Keys


def with_cumulative_weights(histogram: DataFrame, keys: Keys) -> DataFrame:
    """Add each group's ``total`` weight, and the weight ``through`` each row in ascending order of value."""
    ascending = Window.partitionBy(*keys).orderBy("value")
    so_far = ascending.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ascending.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return histogram.withColumns(
        {"through": F.sum("weight").over(so_far), "total": F.sum("weight").over(whole)}
    )


def value_at(position: Column) -> Column:
    """An aggregate over :func:`with_positions`: the group's value at a position counted from 0."""
    return F.min(F.when(F.col("through") > position, F.col("value")))


def percentile(percent: int) -> Column:
    """An aggregate over :func:`with_positions`, interpolated linearly between neighbouring values."""
    position = (F.col("total") - 1) * percent / 100
    below = value_at(F.floor(position))
    above = value_at(F.ceil(position))
    return below + (above - below) * F.max(position - F.floor(position))
