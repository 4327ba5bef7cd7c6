"""Helpers for applying a Python function to the rows of each partition with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterator[tuple]

# Rows can be whole documents, so only this many are converted to Python objects at a time.
_ROW_BATCH_SIZE = 512

# Use smaller batches than Spark's default: each is copied several times off-heap, in the JVM and the Python worker.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20


def map_rows(
    df: DataFrame, func: Callable[[Rows], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which takes and yields tuples. Rows are transferred in Arrow batches.

    Sets a small Arrow batch size on the session if none is configured.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(func(_batches_to_tuples(batches)))
        while chunk := list(islice(results, _ROW_BATCH_SIZE)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def _batches_to_tuples(batches: Iterator[pa.RecordBatch]) -> Rows:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROW_BATCH_SIZE).columns
                ),
                strict=True,
            )
