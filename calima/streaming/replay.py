"""Replaying stored tables through a stream in several deliveries, as in a backfill."""

import json
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import long_array
from calima.runtime import concurrently, checkpoint_to_parquet
from calima.sources.folders import Location
from calima.sources.warehouse import Warehouse
from calima.streaming.live import LiveTable

NUM_DELIVERIES = 3

# Marks a staged batch as fully written. It lists the fingerprints of the input files staged as of that batch.
_READY_MARKER = "_ready"


class Feed:
    """An inbox directory that receives every row of a Parquet scan exactly once, unchanged.

    Each replay stages the rows added since the previous one as a batch split into ``NUM_DELIVERIES`` deliveries.
    Rows are assigned by the integer column ``turn`` modulo ``NUM_DELIVERIES``, so they can arrive out of order.
    """

    def __init__(self, df: DataFrame, turn: Column, folder: Warehouse):
        self.spark = folder.spark
        self._rows, self._turn = df, turn
        self._waiting = folder.location("waiting")
        self._inbox = folder.location("inbox")

    def stream(self) -> DataFrame:
        self._inbox.make_folder()
        return self.spark.readStream.schema(self._rows.schema).parquet(
            self._inbox.path, recursiveFileLookup=True
        )

    def prepare(self) -> None:
        """Stage the next batch if the input has changed.

        New files are staged directly. The input is diffed against the inbox only if a previously staged file was
        rewritten or removed.
        """
        fingerprint = F.xxhash64(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
        input_files = {
            value for (value,) in self._rows.select(fingerprint).distinct().collect()
        }
        ready_batches = self._ready_lots()
        staged_files = (
            set(
                json.loads(
                    (self._waiting / ready_batches[-1] / _READY_MARKER).read_text()
                )
            )
            if ready_batches
            else set()
        )
        if input_files == staged_files:
            return
        new_rows = self._rows
        if not staged_files <= input_files:
            for delivery_index in range(NUM_DELIVERIES):
                self.deliver(delivery_index)
            delivered = self.spark.read.schema(new_rows.schema).parquet(
                self._inbox.path, recursiveFileLookup=True
            )
            new_rows = checkpoint_to_parquet(new_rows.exceptAll(delivered))
        elif staged_files:
            new_files = self.spark.tvf.explode(long_array(input_files - staged_files))
            new_rows = new_rows.join(
                F.broadcast(new_files), fingerprint == new_files["col"], "left_semi"
            )
        batch_dir = self._waiting / f"lot_{len(ready_batches):010}"
        concurrently(
            self.spark,
            [
                partial(self._write_delivery, new_rows, batch_dir, delivery_index)
                for delivery_index in range(NUM_DELIVERIES)
            ],
        )
        batch_dir.add_file(_READY_MARKER, json.dumps(sorted(input_files)))

    def deliver(self, delivery_index: int) -> None:
        for batch_name in self._ready_lots():
            delivery_dir = self._waiting / batch_name / f"delivery={delivery_index}"
            if delivery_dir.exists():
                delivery_dir.move_to(
                    self._inbox / f"{batch_name}_delivery_{delivery_index}"
                )

    def _write_delivery(
        self, df: DataFrame, batch_dir: Location, delivery_index: int
    ) -> None:
        """Filter and write one delivery separately, because a single partitioned write would sort the whole input."""
        delivery_df = df.filter(
            F.pmod(self._turn, F.lit(NUM_DELIVERIES)) == delivery_index
        )
        delivery_dir = batch_dir / f"delivery={delivery_index}"
        if delivery_dir.exists() or not delivery_df.isEmpty():
            delivery_df.write.parquet(delivery_dir.path, "overwrite")

    def _ready_lots(self) -> list[str]:
        return [
            name
            for name in self._waiting.names()
            if (self._waiting / name / _READY_MARKER).exists()
        ]


def replay(table: LiveTable, *feeds: Feed) -> DataFrame:
    """Run a stream over its feeds, stopping after each delivery and resuming from the checkpoint for the next."""
    concurrently(feeds[0].spark, [feed.prepare for feed in feeds])
    for delivery_index in range(NUM_DELIVERIES):
        for feed in feeds:
            feed.deliver(delivery_index)
        table.catch_up()
    return table.read()
