"""General helpers for building column expressions."""

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def row_count() -> Column:
    return F.count(F.lit(1))


def long_array(values: Iterable[int]) -> Column:
    """Build a bigint array literal, sent to the JVM as one JSON string instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def prevent_inlining(expression: Column) -> Column:
    """Wrap an expensive expression so downstream filters don't re-evaluate it. Use as a top-level column.

    Predicate pushdown inlines projected expressions into filters, but cannot do so through a generator.
    """
    return F.explode(F.array(expression))
