"""Fixed-point arithmetic on double columns, with results independent of row order.

Rounded daily means feed downstream aggregates and exceedance flags, so floating-point error in a sum could
change a published figure between runs. Values are therefore summed as integer millionths.
Doubles represent integers exactly only up to 2**53, so each value's multiples of 2**20 (blocks) are summed
separately. An extreme outlier then causes neither precision loss nor overflow, and is caught by the range rule
instead of failing the job.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from calima.functions.columns import ColumnLike, as_column

MILLION = 1e6

_BLOCK_SIZE = 2.0**20
# At or above this magnitude, a double can only represent multiples of the block size.
_OVERFLOW_THRESHOLD = 2.0**53 * _BLOCK_SIZE

# Matches a decimal string with optional sign and exponent. A plain cast would also accept "NaN", "1d" or "0x1p3".
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def normalize_negative_zero(value: ColumnLike) -> Column:
    return as_column(value) + 0.0


def to_millionths(value: ColumnLike) -> Column:
    return F.rint(as_column(value) * MILLION)


def rounded_quotient(dividend: Column, divisor: Column, places: int = 1) -> Column:
    """Divide two integer-valued columns, rounding half away from zero. Return null if the divisor is zero."""
    scale = 10.0**places
    return F.round(F.try_divide(dividend * scale, divisor)) / scale


def sum_millionths(value: ColumnLike) -> Column:
    """Sum a column in integer millionths."""
    return _fixed_point_sums(as_column(value))[0]


def exact(statistic: str, value: ColumnLike) -> Column:
    """Return the double nearest the exact ``mean``, ``sum`` or ``max``, so equal decimal results compare equal."""
    return _fixed_point_statistic(statistic, value, F.try_divide)


def rounded(statistic: str, value: ColumnLike) -> Column:
    """Return the exact statistic rounded to one decimal place, half away from zero."""
    return _fixed_point_statistic(statistic, value, rounded_quotient)


def _fixed_point_statistic(
    statistic: str, value: ColumnLike, divide: Callable[[Column, Column], Column]
) -> Column:
    """Compute the statistic as a ratio of integers, falling back to an approximation if scaling could overflow."""
    value = as_column(value)
    match statistic:
        case "mean":
            (dividend, blocks), count = _fixed_point_sums(value), F.count(value)
            divisor = count * MILLION
            approx = F.try_divide(blocks, count) * _BLOCK_SIZE
        case "sum":
            dividend, blocks = _fixed_point_sums(value)
            divisor = F.lit(MILLION)
            approx = blocks * _BLOCK_SIZE
        case "max":
            approx = F.max(value)
            dividend = to_millionths(approx)
            divisor = F.lit(MILLION)
        case _:
            raise ValueError(
                f"unknown statistic {statistic!r}; use 'mean', 'sum' or 'max'"
            )
    return F.when(
        F.abs(approx) < _OVERFLOW_THRESHOLD, divide(dividend, divisor)
    ).otherwise(approx)


def _fixed_point_sums(value: Column) -> tuple[Column, Column]:
    """Return the sum in integer millionths, and its high-order part as a block count."""
    blocks = F.rint(value * (1 / _BLOCK_SIZE))
    total_blocks = F.sum(blocks)
    return (
        total_blocks * (_BLOCK_SIZE * MILLION)
        + F.sum(to_millionths(value - blocks * _BLOCK_SIZE)),
        total_blocks,
    )
