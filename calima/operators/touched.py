"""Select the rows of a large table that are affected by an incremental update."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calima.functions.times import day_literal
from calima.operators.frames import MAX_BROADCAST_BYTES, size_in_bytes


class TouchedGroups:
    """The groups to recompute: those listed in ``keys``, plus every group on ``whole_days``.

    ``keys`` must be distinct, be stored or cached, and include ``day``. It is broadcast if its size is at most
    ``max_bytes``; otherwise a sort-merge join is used.
    """

    def __init__(
        self,
        keys: DataFrame,
        whole_days: Collection[date] = (),
        max_bytes: int = MAX_BROADCAST_BYTES,
    ):
        bytes_by_day = dict(keys.groupBy("day").agg(size_in_bytes(keys)).collect())
        self.days: list[date] = sorted({*bytes_by_day, *whole_days})
        self._on_whole_day = F.col("day").isin([day_literal(day) for day in whole_days])
        self._keys = keys
        self._join = "broadcast" if sum(bytes_by_day.values()) <= max_bytes else "merge"

    def inside(self, df: DataFrame) -> DataFrame:
        return self._marked(df).filter(self._is_touched()).select(df.columns)

    def outside(self, df: DataFrame) -> DataFrame:
        return self._marked(df).filter(~self._is_touched()).select(df.columns)

    def _marked(self, df: DataFrame) -> DataFrame:
        return df.join(
            self._keys.withColumn("_listed", F.lit(True)).hint(self._join),
            self._keys.columns,
            "left",
        )

    def _is_touched(self) -> Column:
        return self._on_whole_day | F.col("_listed").isNotNull()
