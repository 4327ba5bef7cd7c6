"""Helpers for comparing a Spark result with a DuckDB query, ignoring row order."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from calima.sources.tables import SCHEMAS


def connect(
    data_dir: str, tables: Iterable[str] = SCHEMAS
) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in tables:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS
) -> None:
    with connect(data_dir, tables) as connection:
        assert_same_rows(result.toArrow(), pa.table(connection.sql(sql)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and values match, with a 1e-9 tolerance for floating-point values."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
    pd.testing.assert_frame_equal(
        _in_order(actual), _in_order(expected), rtol=1e-9, atol=1e-9
    )


def _in_order(table: pa.Table) -> pd.DataFrame:
    doubles_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in doubles_last]
    ).to_pandas()
