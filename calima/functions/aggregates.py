"""Aggregates with defined results for ties and for constant or empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from calima.functions.columns import ColumnLike, as_column


def arg_max(label: ColumnLike, value: ColumnLike) -> Column:
    """Return the label of the maximum non-null value, breaking ties by the smallest label."""
    value = as_column(value)
    sort_key = F.struct((-value).alias("rank"), as_column(label).alias("label"))
    return F.min(F.when(value.isNotNull(), sort_key))["label"]


def count_true(flag: ColumnLike) -> Column:
    """Count true values, returning null rather than 0 if every flag is null."""
    return F.sum(as_column(flag).cast("int"))


def has_multiple_values(value: ColumnLike) -> Column:
    """Check whether a group has more than one distinct value, avoiding the rounding error of a variance check."""
    return F.min(value) < F.max(value)


def correlation(x: ColumnLike, y: ColumnLike) -> Column:
    """Compute the Pearson correlation, returning null instead of raising if either column is constant.

    Both columns must be non-null in every row.
    """
    stddev_product = F.sqrt(F.var_pop(x)) * F.sqrt(F.var_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )
