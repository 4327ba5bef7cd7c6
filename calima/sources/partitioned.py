"""A partitioned Parquet table in which each change writes only the affected partitions, in a single pass."""

import json
import uuid
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from calima.runtime import concurrently, create_local_df
from calima.sources.warehouse import Warehouse

PartitionValue = date | int

# A partition value, or the path of a single bucket as returned by ``PartitionedTable.parts_of``.
PartitionKey = PartitionValue | str


class PartitionedTable:
    """A table optionally partitioned by a date or integer ``column``, and hashed by city into ``buckets``.

    Each write goes to a new ``version=<id>`` directory and is committed by adding a manifest under ``_commits`` that
    maps each bucket path to its versions. Commits are atomic for readers, and a crash loses no data.
    Concurrent writers are not supported. An existing table keeps its bucket count until it is replaced.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        column: str | None = "day",
        buckets: int = 1,
    ):
        self.schema = schema.toNullable()
        self.column = column
        self._buckets = buckets
        self._levels = [column, "bucket"] if column else ["bucket"]
        self._spark = warehouse.spark
        self._table = warehouse.location(name)
        self._commits = self._table / "_commits"
        self._last_commit = max(
            (int(name) for name in self._commits.names() if name.isdigit()), default=0
        )

    def partitions(self) -> list[PartitionValue]:
        """Return the sorted values of all non-empty partitions."""
        return sorted(
            {_parse_partition_value(path) for path in self._manifest()["parts"]}
        )

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Return the distinct partition values in ``df``, sorted."""
        return sorted(value for (value,) in df.select(self.column).distinct().collect())

    def parts_of(self, df: DataFrame) -> list[PartitionKey]:
        """Return the relative paths of the buckets that the rows of ``df`` belong to."""
        bucket_rows = (
            _with_bucket(df, self._manifest()["buckets"])
            .select(self._levels)
            .distinct()
            .collect()
        )
        return [
            "/".join(f"{level}={row[level]}" for level in self._levels)
            for row in bucket_rows
        ]

    def read(self, partition_keys: Collection[PartitionKey] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions or buckets without listing any other files."""
        versions_by_path = self._manifest()["parts"]
        selected_paths = (
            versions_by_path
            if partition_keys is None
            else self._among(versions_by_path, partition_keys)
        )
        data_dirs = [
            (self._table / version / path).path
            for path in selected_paths
            for version in versions_by_path[path]
        ]
        if not data_dirs:
            return create_local_df(self._spark, [], self.schema)
        reader = self._spark.read.schema(self.schema).option(
            "basePath", self._table.path
        )
        return reader.parquet(*data_dirs).select(self.schema.names)

    def replace(self, df: DataFrame, *, gathered: bool = False) -> None:
        """Overwrite the whole table with ``df``."""
        self.commit(self._write(df, self._buckets, gathered), self._buckets)

    def append(self, df: DataFrame, *, gathered: bool = False) -> None:
        self.rewrite([], df, gathered=gathered)

    def rewrite(
        self,
        partition_keys: Collection[PartitionKey],
        df: DataFrame,
        *,
        gathered: bool = False,
    ) -> None:
        """Drop the given partitions or buckets and append ``df``, which may be derived from this table.

        Set ``gathered`` to skip the shuffle when ``df`` is already partitioned so that each task writes few buckets.
        """
        manifest = self._manifest()
        versions_by_path = manifest["parts"]
        for path in self._among(versions_by_path, partition_keys):
            del versions_by_path[path]
        for path, versions in self._write(df, manifest["buckets"], gathered).items():
            versions_by_path[path] = versions_by_path.get(path, []) + versions
        self.commit(versions_by_path, manifest["buckets"])

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, which must be stored or cached, on ``keys``. A key must never change partition or bucket."""
        if bucket_paths := self.parts_of(df):
            self.rewrite(
                bucket_paths,
                self.read(bucket_paths)
                .join(df, list(keys), "left_anti")
                .unionByName(df),
            )

    def expire(self, cutoff: PartitionValue) -> None:
        """Drop partitions before ``cutoff`` and purge their data by overwriting them with an empty DataFrame."""
        manifest = self._manifest()
        retained = {
            path: versions
            for path, versions in manifest["parts"].items()
            if _parse_partition_value(path) >= cutoff
        }
        self.commit(retained, manifest["buckets"])
        versions = [
            self._table / name
            for name in self._table.names()
            if name.startswith("version=")
        ]
        expired_dirs = [
            version / name
            for version in versions
            for name in version.names()
            if name.startswith(f"{self.column}=")
            and _parse_partition_value(name) < cutoff
        ]
        non_empty_dirs = [
            folder
            for folder in expired_dirs
            if any(name.startswith("bucket=") for name in folder.names())
        ]
        empty_df = self.read([]).drop(self.column)
        concurrently(
            self._spark,
            [
                partial(empty_df.write.parquet, folder.path, "overwrite")
                for folder in non_empty_dirs
            ],
        )

    def unused_versions(self) -> list[str]:
        """Return unreferenced version directories, which a cleanup job may delete while no write is in progress."""
        referenced = {
            version
            for versions in self._manifest()["parts"].values()
            for version in versions
        }
        return [
            (self._table / name).path
            for name in set(self._table.names()) - referenced
            if name.startswith("version=")
        ]

    def commit(self, versions_by_path: dict[str, list[str]], buckets: int) -> None:
        """Commit a new manifest that lists the versions of every bucket in the table."""
        self._commits.add_file(
            f"{self._newest_commit() + 1:010}",
            json.dumps({"buckets": buckets, "parts": versions_by_path}),
        )

    def _write(
        self, df: DataFrame, buckets: int, gathered: bool
    ) -> dict[str, list[str]]:
        """Write a new version. Rebalancing avoids small files while still splitting large buckets across tasks."""
        version = f"version=v{uuid.uuid4().hex}"
        bucketed = _with_bucket(df.select(self.schema.names), buckets)
        if not gathered:
            bucketed = bucketed.hint("rebalance", *self._levels)
        bucketed.write.parquet((self._table / version).path, partitionBy=self._levels)
        paths = [""]
        for level in self._levels:
            children = (
                (path, name)
                for path in paths
                for name in (self._table / version / path).names()
            )
            paths = [
                f"{path}/{name}".lstrip("/")
                for path, name in children
                if name.startswith(f"{level}=")
            ]
        return {path: [version] for path in paths}

    def _manifest(self) -> dict:
        if commit_number := self._newest_commit():
            return json.loads((self._commits / f"{commit_number:010}").read_text())
        return {"buckets": self._buckets, "parts": {}}

    def _newest_commit(self) -> int:
        while (self._commits / f"{self._last_commit + 1:010}").exists():
            self._last_commit += 1
        return self._last_commit

    def _among(
        self, bucket_paths: Collection[str], partition_keys: Collection[PartitionKey]
    ) -> list[str]:
        requested = {
            key if isinstance(key, str) else f"{self.column}={key}"
            for key in partition_keys
        }
        return [
            path
            for path in bucket_paths
            if path in requested or path.partition("/")[0] in requested
        ]


def _with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn(
        "bucket",
        F.pmod(F.xxhash64("city"), F.lit(buckets)) if buckets > 1 else F.lit(0),
    )


def _parse_partition_value(path: str) -> PartitionValue:
    value = path.partition("/")[0].partition("=")[2]
    return int(value) if value.isdigit() else date.fromisoformat(value)
