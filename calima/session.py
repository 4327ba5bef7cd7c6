"""SparkSession builders tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs repeat the same few stages. These two settings let all their queries and streams share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Hourly aggregates have far more groups than the first-level hash map holds, so probing it only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


def get_cluster_session() -> SparkSession:
    """Get or create a session based on the ``spark-submit`` options and cluster defaults."""
    return SparkSession.builder.appName("calima").config(map=_SETTINGS).getOrCreate()


def get_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session sized for ``cores`` threads."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Readings compress to under two bytes a row, so even a small file or shuffle is worth splitting.
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Listing a local directory on the driver is faster than launching a job to do it.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("calima").master(f"local[{cores}]")
    return builder.config(
        map={**_SETTINGS, **local_settings, **(settings or {})}
    ).getOrCreate()
