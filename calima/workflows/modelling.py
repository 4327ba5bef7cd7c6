"""Build the model tables from the raw tables. Each is materialized before downstream models read it."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from calima.measures import MEASURES, Measure
from calima.operators.episodes import episode_days
from calima.operators.frames import Keys, choose_layout, union_sources
from calima.operators.rollups import aggregate_daily_metrics
from calima.operators.staging import stage_hourly, filter_invalid_ts_rows
from calima.operators.summaries import city_summary, weekend_contrast
from calima.runtime import concurrently
from calima.sources.warehouse import Warehouse

# A model builds a DataFrame from its upstream tables, keyed by name.
Model = Callable[[Mapping[str, DataFrame]], DataFrame]

MODEL_TABLES = (
    "stg_hourly",
    "daily",
    "city_summary",
    "no2_weekday_weekend",
    "dust_episodes",
)


def store_hourly(
    warehouse: Warehouse,
    raw: Mapping[str, DataFrame],
    measures: Sequence[Measure] = MEASURES,
    partition_by: Keys = (),
) -> DataFrame:
    """Overwrite ``stg_hourly`` with staged rows and ``quarantine`` with raw rows that have invalid timestamps."""
    writes = [
        partial(
            warehouse.replace, "stg_hourly", stage_hourly(raw, measures), partition_by
        ),
        partial(
            warehouse.replace, "quarantine", filter_invalid_ts_rows(union_sources(raw))
        ),
    ]
    return concurrently(warehouse.spark, writes)[0]


def store_models(
    warehouse: Warehouse,
    raw: Mapping[str, DataFrame],
    cities: DataFrame,
    measures: Sequence[Measure] = MEASURES,
    further_models: Mapping[str, Model] | None = None,
    partition_by: Keys = (),
) -> dict[str, DataFrame]:
    """Rebuild the five model tables, then ``further_models`` in order. Return all tables by name.

    ``partition_by`` applies to the hourly table, the only large one.
    """
    inputs = {f"raw_{source}": df for source, df in raw.items()}
    inputs |= {
        "cities": cities,
        "stg_hourly": store_hourly(warehouse, raw, measures, partition_by),
    }
    return store_daily_models(warehouse, inputs, measures, further_models)


def store_daily_models(
    warehouse: Warehouse,
    inputs: Mapping[str, DataFrame],
    measures: Sequence[Measure] = MEASURES,
    further_models: Mapping[str, Model] | None = None,
    by: Keys = (),
    concurrent_models: Mapping[str, Model] | None = None,
) -> dict[str, DataFrame]:
    """Rebuild all models downstream of ``stg_hourly``. ``inputs`` must contain ``stg_hourly`` and ``cities``.

    ``concurrent_models`` run in parallel with the three models derived from ``daily``, so cannot depend on them.
    """
    tables, cities = dict(inputs), inputs["cities"]
    tables["daily"] = warehouse.replace(
        "daily", aggregate_daily_metrics(tables["stg_hourly"], measures, by)
    )
    daily = tables["daily"].transform(choose_layout(warehouse.size("daily")))
    tables |= warehouse.replace_all(
        {
            "city_summary": partial(city_summary, daily, cities, by),
            "no2_weekday_weekend": partial(weekend_contrast, daily, by),
            "dust_episodes": partial(episode_days, daily, by),
            **{
                name: partial(model, tables | {"daily": daily})
                for name, model in (concurrent_models or {}).items()
            },
        }
    )
    for name, model in (further_models or {}).items():
        if name in tables:
            raise ValueError(f"there already is a table named {name!r}")
        tables[name] = warehouse.replace(name, model(tables))
    return tables
