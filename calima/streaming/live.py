"""Two strategies for maintaining a table from a stream: upserts and incremental recomputation."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from calima.operators.frames import Keys
from calima.operators.gathering import DaySizes, repartition_by_keys, repartition_by_day
from calima.operators.touched import TouchedGroups
from calima.runtime import cached, concurrently, create_local_df
from calima.sources.partitioned import PartitionedTable
from calima.sources.warehouse import Warehouse

Transform = Callable[[DataFrame], DataFrame]

# Batches between compactions, which deduplicate the log partitions affected by that batch and merge their small files.
COMPACT_EVERY = 50


@dataclass(frozen=True)
class LiveTable:
    """A streaming query that is ready to start, and the table it maintains.

    Set a trigger on ``writer`` and start it to run continuously, or call :meth:`catch_up` on a schedule.
    """

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    @classmethod
    def of(
        cls,
        stream: DataFrame,
        warehouse: Warehouse,
        name: str,
        process_batch: Callable[[DataFrame, int], None],
        read: Callable[[], DataFrame],
    ) -> "LiveTable":
        """Create a live table that calls ``process_batch`` with each micro-batch and its ID.

        ``process_batch`` must be idempotent, since the last batch may be replayed.
        """
        writer = stream.writeStream.option(
            "checkpointLocation", warehouse.location(f"{name}_progress").path
        )
        return cls(writer.outputMode("update").foreachBatch(process_batch), read)

    def catch_up(self) -> None:
        """Resume from the last checkpoint, process all available data, and stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()

    def viewed_as(self, transform: Transform) -> "LiveTable":
        return LiveTable(self.writer, lambda: transform(self.read()))


def create_upsert_table(
    changes: DataFrame,
    warehouse: Warehouse,
    name: str,
    keys: Keys,
    partition_col: str | None = None,
    buckets: int = 1,
) -> LiveTable:
    """Persist a streaming aggregate by upserting the rows changed in each micro-batch."""
    table = PartitionedTable(warehouse, name, changes.schema, partition_col, buckets)

    def upsert_batch(batch: DataFrame, _: int) -> None:
        table.upsert(warehouse.replace(f"{name}_changes", batch), keys)

    return LiveTable.of(changes, warehouse, name, upsert_batch, table.read)


def create_recomputed_table(
    facts: DataFrame,
    warehouse: Warehouse,
    name: str,
    deduplicate: Transform,
    derive: Transform,
    group: Keys = ("city", "day"),
) -> LiveTable:
    """Maintain ``derive(deduplicate(all facts so far))`` in a table, recomputing only the groups a batch affects.

    ``deduplicate`` keeps one fact per key and must return the same result regardless of duplicates, which makes
    batch replays idempotent. Each batch is deduplicated and appended to a log partitioned by ``day``, from which later
    batches read only their own days. ``derive`` must process each group independently. Rows are repartitioned by group,
    so filtering, deduplication and derivation share one shuffle, however many groups a batch affects.
    """
    spark = warehouse.spark
    empty_facts = deduplicate(create_local_df(spark, [], facts.schema))
    fact_log = PartitionedTable(warehouse, f"{name}_log", empty_facts.schema)
    table = PartitionedTable(warehouse, name, derive(empty_facts).schema)
    non_day_keys = [name for name in group if name != "day"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deduplicated = deduplicate(
            repartition_by_keys(batch, ["city", "day"], batch.count())
        )
        with cached(deduplicated) as new_facts, cached(
            new_facts.select(*group).distinct()
        ) as groups:
            affected = TouchedGroups(groups)
            combined_facts = fact_log.read(affected.days).unionByName(new_facts)
            day_sizes = DaySizes.of(combined_facts)
            affected_facts = deduplicate(
                affected.inside(
                    repartition_by_keys(combined_facts, group, day_sizes.total)
                )
            )
            output_df = affected.outside(
                repartition_by_keys(table.read(affected.days), group, day_sizes.total)
            ).unionByName(derive(affected_facts))
            append_to_log = partial(
                fact_log.append,
                repartition_by_day(new_facts, day_sizes, non_day_keys),
                gathered=True,
            )
            update_table = partial(
                table.rewrite,
                affected.days,
                repartition_by_day(output_df, day_sizes, non_day_keys),
                gathered=True,
            )
            concurrently(spark, [append_to_log, update_table])
        if (batch_id + 1) % COMPACT_EVERY == 0:
            fact_log.rewrite(affected.days, deduplicate(fact_log.read(affected.days)))

    return LiveTable.of(facts, warehouse, name, process_batch, table.read)
