"""Raw responses stored as one JSON file each, so that a download can be replayed offline."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calima.operators.frames import union_sources
from calima.sources.responses import RESPONSE_KEY
from calima.sources.warehouse import Warehouse


def save_responses(warehouse: Warehouse, name: str, responses: DataFrame) -> str:
    """Write each non-null raw body to its own file under ``name/run_id=<id>/source=<source>`` and return the root path.

    The text writer appends a trailing newline, which :func:`read_saved_responses` strips.
    """
    path = warehouse.location(name).path
    bodies = responses.dropna(subset="body").select(*RESPONSE_KEY, "body")
    bodies.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(RESPONSE_KEY).text(path)
    return path


def read_saved_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(run_id, source, body)`` rows exactly as they were passed to :func:`save_responses`."""
    # Partition discovery would fail on an empty directory, so the key is extracted from the file path.
    key_pattern = r"/run_id=(-?\d+)/source=([^/]+)/[^/]+\z"
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.regexp_extract("_metadata.file_path", key_pattern, 1)
        .cast("bigint")
        .alias("run_id"),
        F.regexp_extract("_metadata.file_path", key_pattern, 2).alias("source"),
        F.left("value", F.length("value") - 1).alias("body"),
    )


def read_download(
    spark: SparkSession, paths_by_source: Mapping[str, str], run_id: int
) -> DataFrame:
    """Read one download's responses from externally saved JSON files, one per source."""
    bodies = union_sources(
        {
            source: spark.read.text(path, wholetext=True)
            for source, path in paths_by_source.items()
        }
    )
    return bodies.select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        "source",
        F.col("value").alias("body"),
    )


def read_city_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of objects with ``city``, ``lat``, ``lon`` and ``note``, adding the array index as ``pos``."""
    schema = "array<struct<city: string, lat: double, lon: double, note: string>>"
    cities = F.from_json("value", schema, {"mode": "FAILFAST"})
    return (
        spark.read.text(path, wholetext=True)
        .select(F.posexplode(cities))
        .select("pos", "col.*")
    )
