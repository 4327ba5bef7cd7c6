"""Load city lists, responses and CSV lines into warehouse tables, recording the reason for each rejection."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calima.measures import SOURCES
from calima.operators.city_lists import validate_run_lists
from calima.operators.frames import union_by_name, ensure_min_parallelism
from calima.sources import long_csv, responses
from calima.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_OTHER_SOURCES = "other"


@dataclass(frozen=True)
class LoadResult:
    """The long-format raw table for each source, and a log with one row per response."""

    raw: dict[str, DataFrame]
    log: DataFrame

    def rows(self) -> DataFrame:
        return union_by_name(self.raw.values())

    def row_counts(self) -> dict[str, int]:
        """Return the number of rows loaded into each raw table, according to the log."""
        loaded = self.log.filter(F.col("reason").isNull())
        counts = [
            F.sum(F.when(_source_filter(source), F.col("row_count"))).alias(source)
            for source in self.raw
        ]
        return loaded.agg(*counts).fillna(0).first().asDict()


def store_city_lists(
    warehouse: Warehouse, runs: DataFrame, run_cities: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``cities`` with the lists that have a valid key. Return the validation log and the stored lists."""
    validation_log = warehouse.replace(
        "city_list_log", validate_run_lists(runs, run_cities)
    )
    return validation_log, warehouse.replace(
        "cities",
        run_cities.join(validation_log.filter("accepted"), "run_id", "left_semi"),
    )


def store_response_log(
    warehouse: Warehouse, raw_responses: DataFrame, run_cities: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Parse each response body once and log its validation result. Return the parsed responses and the log."""
    parsed = warehouse.replace(
        "parsed_responses", responses.parse_responses(raw_responses)
    )
    return parsed, warehouse.replace(
        "response_log",
        responses.validate_parsed_responses(parsed.drop("items"), run_cities),
    )


def store_raw_tables(
    warehouse: Warehouse, rows: DataFrame, sources: tuple[str, ...] = SOURCES
) -> dict[str, DataFrame]:
    """Split the flattened rows by source and overwrite each ``raw_<source>`` table."""
    stored = warehouse.replace_all(
        {f"raw_{source}": rows.filter(_source_filter(source)) for source in sources}
    )
    return dict(zip(sources, stored.values(), strict=True))


def load_responses(
    warehouse: Warehouse, raw_responses: DataFrame, run_cities: DataFrame
) -> LoadResult:
    """Validate responses and flatten the valid ones. Sources other than air and weather go to ``raw_other``."""
    parsed, log = store_response_log(warehouse, raw_responses, run_cities)
    flattened = responses.flatten(parsed, log, run_cities)
    result = LoadResult(
        store_raw_tables(warehouse, flattened, (*SOURCES, _OTHER_SOURCES)), log
    )
    logger.info("rows loaded per source: %s", result.row_counts())
    return result


def load_csv_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite ``raw_csv`` with the valid lines and ``rejected_lines`` with the rest."""
    accepted, rejected = long_csv.parse_csv_lines(ensure_min_parallelism(lines))
    tables = {
        "raw_csv": accepted.select("file_id", *long_csv.LONG_COLUMNS),
        "rejected_lines": rejected,
    }
    return warehouse.replace_all(tables)["raw_csv"]


def _source_filter(source: str) -> Column:
    return (
        ~F.col("source").isin(*SOURCES)
        if source == _OTHER_SOURCES
        else F.col("source") == source
    )
