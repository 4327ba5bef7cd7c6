"""Helpers for building small test inputs. All cities and readings in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from calima.runtime import create_local_df
from calima.sources.tables import SCHEMAS

MONDAY = date(2026, 1, 5)


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after the start of ``MONDAY``."""
    return datetime.combine(MONDAY, time()) + timedelta(hours=hours)


def timestamp_str_at(hours: float) -> str:
    return timestamp_at(hours).isoformat(timespec="minutes")


def make_series(
    city: str,
    variable: str,
    values: Iterable[float | None],
    start: float = 0,
    step: float = 1,
) -> list[tuple]:
    """Build raw rows with one value every ``step`` hours."""
    return [
        (city, timestamp_str_at(start + index * step), variable, value)
        for index, value in enumerate(values)
    ]


def make_daily_series(
    city: str, variable: str, values: Iterable[float | None]
) -> list[tuple]:
    return make_series(city, variable, values, step=24)


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, SCHEMAS[name])


def make_historical_air(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a raw air table with a far-future sentinel reading, so that all ``rows`` count as historical."""
    return table(spark, "raw_air", [*rows, ("Ahead", "2030-01-01T00:00", "pm10", None)])


def make_cities(spark: SparkSession, *names: str) -> DataFrame:
    return table(
        spark,
        "cities",
        [
            (name, 10.0 + index, 20.0, f"about {name}", 1)
            for index, name in enumerate(names)
        ],
    )


def make_response_body(
    items: Sequence[Mapping[str, Sequence | float | None]], hours: int, start: int = 0
) -> str:
    """Build a JSON response body with one item per mapping. Scalar values are expanded to constant series."""
    timestamps = [timestamp_str_at(start + hour) for hour in range(hours)]
    expanded_items = [
        {name: v if isinstance(v, list) else [v] * hours for name, v in item.items()}
        for item in items
    ]
    return json.dumps(
        [{"hourly": {"time": timestamps, **item}} for item in expanded_items]
    )


def write_tables(
    spark: SparkSession, folder: Path, tables: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write all input tables to ``folder`` as Parquet. Any missing from ``tables`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            table(spark, name, tables.get(name, [])).toArrow(),
            folder / f"{name}.parquet",
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
