"""Streaming ingestion of responses."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from calima.functions.columns import row_count
from calima.operators.frames import broadcast_if_small
from calima.operators.staging import with_parsed_ts
from calima.runtime import concurrently
from calima.sources import responses
from calima.sources.partitioned import PartitionedTable
from calima.sources.tables import LONG_SCHEMA
from calima.sources.warehouse import Warehouse
from calima.streaming.live import LiveTable
from calima.workflows.loading import store_response_log

_RESPONSE_KEY_SCHEMA = "batch bigint, run_id bigint, source string"


def ingest_long_readings(
    response_stream: DataFrame, run_cities: DataFrame, warehouse: Warehouse
) -> LiveTable:
    """Append readings from valid responses to ``long_readings``, and rejected responses to ``refused_responses``.

    Each micro-batch writes its own partition, which is overwritten on replay, so every row is stored exactly once.
    """
    readings_table = PartitionedTable(
        warehouse,
        "long_readings",
        StructType.fromDDL(f"{_RESPONSE_KEY_SCHEMA}, {LONG_SCHEMA}"),
        "batch",
    )
    rejected_table = PartitionedTable(
        warehouse,
        "refused_responses",
        StructType.fromDDL(f"{_RESPONSE_KEY_SCHEMA}, reason string, body string"),
        "batch",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed, response_log = store_response_log(
            warehouse.folder("last_batch"), batch, run_cities
        )
        outputs = {
            readings_table: responses.flatten(parsed, response_log, run_cities),
            rejected_table: batch.join(
                broadcast_if_small(response_log.dropna(subset="reason")),
                responses.RESPONSE_KEY,
            ),
        }
        batch_outputs = {
            table: df.withColumn("batch", F.lit(batch_id))
            for table, df in outputs.items()
        }
        concurrently(
            warehouse.spark,
            [
                partial(table.rewrite, [batch_id], df)
                for table, df in batch_outputs.items()
            ],
        )

    return LiveTable.of(
        response_stream,
        warehouse,
        "long_readings",
        process_batch,
        lambda: readings_table.read().drop("batch"),
    )


def compute_delivery_totals(readings: DataFrame) -> DataFrame:
    """Compute run, row and null counts and the timestamp range per source, city and variable."""
    keys = ["source", "city", "variable"]
    per_run = (
        with_parsed_ts(readings)
        .groupBy(*keys, "run_id")
        .agg(
            row_count().alias("rows"),
            F.count("value").alias("values"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )
    return per_run.groupBy(*keys).agg(
        row_count().alias("runs"),
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("values")).alias("null_values"),
        F.min("first").alias("first_ts"),
        F.max("last").alias("last_ts"),
    )
