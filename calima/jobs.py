"""Job discovery, and loading of the SQL used to cross-check job results."""

import inspect
from collections.abc import Callable, Sequence
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from calima.plans import (
    dust,
    ingest,
    learning,
    models,
    quality,
    refresh,
    reports,
    revisions,
    sample,
    series,
    spatial,
)
from calima.streaming import jobs as streams

Job = Callable[..., DataFrame]

_MODULES = (
    refresh,
    ingest,
    models,
    quality,
    reports,
    dust,
    series,
    spatial,
    revisions,
    streams,
    learning,
)
_USES_PREFIX = "-- uses: "


def all_jobs() -> dict[str, Job]:
    """Return the air-quality jobs, keyed by name."""
    return discover_jobs(*_MODULES)


def sample_jobs() -> dict[str, Job]:
    """Return ``all_jobs``, with the sample data's date and focus city supplied to the jobs that need them."""
    return discover_jobs(*_MODULES, sample)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find the public functions defined in ``modules`` whose required parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _required_arguments(function) == ["spark", "data_dir"]
    }


def _required_arguments(function: Callable) -> list[str]:
    return [
        name
        for name, param in inspect.signature(function).parameters.items()
        if param.default is param.empty
    ]


def load_cross_check_sql(job: Job) -> str | None:
    """Load the DuckDB query that must reproduce the job's result from the input tables, or None if it has none.

    The query is read from the ``sql`` directory next to the job's module. An optional first line ``-- uses: ...``
    lists the CTE files in ``plans/sql/shared`` to prepend.
    """
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0] or __package__)
        / "sql"
        / f"{job.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    query = sql_file.read_text(encoding="utf-8")
    if not query.startswith(_USES_PREFIX):
        return query
    return prepend_shared_ctes(
        query, query.splitlines()[0].removeprefix(_USES_PREFIX).split(", ")
    )


def prepend_shared_ctes(query: str, names: Sequence[str]) -> str:
    """Prepend the CTEs from the named shared SQL files to a DuckDB query."""
    shared_dir = resources.files("calima.plans") / "sql" / "shared"
    ctes = ",\n".join(
        (shared_dir / f"{name}.sql").read_text(encoding="utf-8").rstrip()
        for name in names
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query})"
