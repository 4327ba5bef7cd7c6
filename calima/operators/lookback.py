"""Fixed-duration lookback windows that avoid processing a whole time series in one task."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from calima.functions.times import HOURS_PER_DAY, SECONDS_PER_HOUR, to_epoch_seconds

_BLOCK_SECONDS = 32 * HOURS_PER_DAY * SECONDS_PER_HOUR


class LookbackWindow:
    """Window functions over the last ``hours`` of each city's series, computed in blocks of 32 days.

    Rows near the end of a block are replicated into the next as overlap. The result equals that of one
    window per city, but a long or densely sampled series is distributed across many tasks.
    """

    def __init__(self, hours: int):
        self.seconds = hours * SECONDS_PER_HOUR
        self._block_seconds = max(_BLOCK_SECONDS, self.seconds)
        self._in_order = Window.partitionBy("city", "_block").orderBy("_second")

    @property
    def trailing(self) -> WindowSpec:
        """A range frame covering the current row and the rows less than ``hours`` before it."""
        return self._in_order.rangeBetween(1 - self.seconds, Window.currentRow)

    @property
    def running(self) -> WindowSpec:
        """A cheaper, cumulative frame that ends at the current row and looks back at least ``hours``."""
        return self._in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def with_columns(self, hourly: DataFrame, columns: dict[str, Column]) -> DataFrame:
        """Add ``columns`` defined over :attr:`trailing` or :attr:`running`. The input needs ``city`` and ``ts``."""
        source_block = F.floor(F.col("_second") / self._block_seconds)
        last_block = F.floor((F.col("_second") + self.seconds) / self._block_seconds)
        with_epoch = hourly.withColumn("_second", to_epoch_seconds("ts"))
        replicated = with_epoch.withColumn(
            "_block", F.explode(F.sequence(source_block, last_block))
        )
        return (
            replicated.withColumns(columns)
            .filter(F.col("_block") == source_block)
            .drop("_second", "_block")
        )
