"""A directory of tables that are fully overwritten on each write."""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from calima.runtime import concurrently, new_scratch_path
from calima.sources.folders import Location

_MARKER_FILE = "_calima"

# JSON files carry no schema, so a JSON table stores its schema in this sidecar file.
_JSON_SCHEMA_FILE = "_schema"


class Warehouse:
    """Named tables under ``root``, which defaults to a new subdirectory of the shared checkpoint directory.

    The root must be new, empty or an existing warehouse, so overwriting a table never affects unrelated files.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, str(root) if root else new_scratch_path(spark))
        self._schemas: dict[str, StructType] = {}
        if not (self.root / _MARKER_FILE).exists():
            if set(self.root.names()) - {_MARKER_FILE}:
                raise FileExistsError(
                    f"{self.root.path} holds other files; choose a new or empty folder"
                )
            (self.root / _MARKER_FILE).make_folder()

    def location(self, name: str) -> Location:
        """Return a table's location. Names must be identifiers, which prevents path traversal outside the root."""
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a valid table name")
        return self.root / name

    def folder(self, name: str) -> "Warehouse":
        return Warehouse(self.spark, self.location(name).path)

    def read(self, name: str, also_in: Sequence[Location] = ()) -> DataFrame:
        """Read a table, together with the tables of the same name and format in the ``also_in`` warehouses."""
        paths = [self.location(name).path, *((root / name).path for root in also_in)]
        schema_file = self.location(name) / _JSON_SCHEMA_FILE
        if name not in self._schemas:
            if schema_file.exists():
                return self.spark.read.json(
                    paths,
                    StructType.fromJson(json.loads(schema_file.read_text())),
                    mode="FAILFAST",
                )
            return self.spark.read.schema(
                self.spark.read.parquet(paths[0]).schema
            ).parquet(*paths)
        schema = self._schemas[name]
        return self.spark.read.schema(schema).parquet(*paths).select(schema.names)

    def size(self, *names: str) -> int:
        """Return the total storage size of the given tables in bytes."""
        return sum(self.location(name).size() for name in names)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back. The schema is preserved even if ``df`` is empty."""
        table = self.location(name)
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        output_df.write.option("partitionOverwriteMode", "static").parquet(
            table.path, "overwrite", list(partition_by)
        )
        if partition_by and not any("=" in entry for entry in table.names()):
            df.limit(0).write.parquet(table.path, "append")
        self._schemas[name] = df.schema
        return self.read(name)

    def replace_json(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table as JSON Lines, with ISO dates and explicit null fields, and read it back."""
        table = self.location(name)
        df.write.mode("overwrite").json(
            table.path, ignoreNullFields=False, dateFormat="yyyy-MM-dd"
        )
        table.add_file(_JSON_SCHEMA_FILE, df.schema.json())
        self._schemas.pop(name, None)
        return self.read(name)

    def replace_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently. The tables must not depend on each other.

        A table may be passed as a callable, so that Spark jobs triggered while building it also run concurrently.
        """

        def write_table(name: str) -> DataFrame:
            df_or_factory = tables[name]
            return self.replace(
                name, df_or_factory() if callable(df_or_factory) else df_or_factory
            )

        results = concurrently(
            self.spark, [partial(write_table, name) for name in tables]
        )
        return dict(zip(tables, results, strict=True))
