"""Jobs that validate and ingest API responses, city lists and CSV data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calima.measures import SOURCES
from calima.operators.frames import union_sources
from calima.operators.profiling import compute_control_totals
from calima.operators.ranking import top_n_per_group
from calima.operators.staging import (
    deduplicate_sources,
    stage_hourly,
    filter_invalid_ts_rows,
)
from calima.runtime import concurrently
from calima.sources import responses
from calima.sources.long_csv import read_long_csv, write_long_csv
from calima.sources.response_files import read_saved_responses, save_responses
from calima.sources.tables import Tables
from calima.sources.warehouse import Warehouse
from calima.workflows import loading


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each saved response, reporting the first error if it is invalid."""
    tables = Tables(spark, data_dir)
    validated = responses.validate_parsed_responses(
        responses.parse_responses(tables["responses"]), tables["run_cities"]
    )
    return validated.select("run_id", "source", "expected", "got", "status")


def ragged_array_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city and variable of each value array whose length differs from its timestamp array."""
    tables = Tables(spark, data_dir)
    return responses.find_ragged_arrays(tables["responses"], tables["run_cities"])


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and load status (loaded, rejected or missing) for both sources of each run."""
    tables = Tables(spark, data_dir)
    return responses.compute_load_counts(
        tables["fetch_runs"], tables["responses"], tables["run_cities"]
    )


def load_city_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the city lists with no duplicate or missing names, and return each run's validation result."""
    tables = Tables(spark, data_dir)
    validation_results, stored = loading.store_city_lists(
        Warehouse(spark, out_dir), tables["fetch_runs"], tables["run_cities"]
    )
    row_counts = (
        stored.groupBy("run_id").count().withColumnRenamed("count", "stored_rows")
    )
    return validation_results.join(row_counts, "run_id", "left").fillna(
        0, "stored_rows"
    )


def load_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten valid responses and write one long-format table per source."""
    tables = Tables(spark, data_dir)
    return loading.load_responses(
        Warehouse(spark, out_dir), tables["responses"], tables["run_cities"]
    ).rows()


def replay_saved_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each network's latest download as JSON files, and rebuild its hourly table from those files."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    run_cities = tables["run_cities"]
    saved_responses = tables["responses"].filter(F.col("source").isin(*SOURCES))
    newest_first = [F.col("started_at").desc(), F.col("run_id").desc()]
    latest_runs = top_n_per_group(
        tables["fetch_runs"], newest_first, 1, ["network_id"]
    ).select("run_id", "network_id")
    download_dir = save_responses(
        warehouse, "downloads", saved_responses.join(latest_runs, "run_id", "left_semi")
    )

    parsed, log = loading.store_response_log(
        warehouse, read_saved_responses(spark, download_dir), run_cities
    )
    readings = responses.flatten(
        parsed,
        log.join(responses.get_complete_runs(log), "run_id", "left_semi"),
        run_cities,
    )
    raw = {source: readings.filter(F.col("source") == source) for source in SOURCES}
    hourly = stage_hourly(raw, by=["run_id"]).join(latest_runs, "run_id")
    key_cols = ["network_id", "city", "ts"]
    return warehouse.replace(
        "stg_hourly", hourly.select(*key_cols, *hourly.drop(*key_cols).columns)
    )


def csv_bulk_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load headerless long-format CSV lines into a typed table, quarantining the malformed ones."""
    return loading.load_csv_lines(
        Warehouse(spark, out_dir), Tables(spark, data_dir)["csv_lines"]
    )


def csv_export_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export both raw tables as CSV, read the files back and compute control totals."""
    raw = Tables(spark, data_dir).raw_by_source()
    export_dir = Warehouse(spark, out_dir).folder("csv")
    paths = concurrently(
        spark,
        [partial(write_long_csv, export_dir, source, df) for source, df in raw.items()],
    )
    reloaded = {
        source: read_long_csv(spark, path)
        for source, path in zip(raw, paths, strict=True)
    }
    return union_sources(
        {
            source: compute_control_totals(df, source, raw[source].count())
            for source, df in reloaded.items()
        }
    )


def normalize_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write both raw tables as one typed, deduplicated table, quarantining rows with invalid timestamps."""
    raw = Tables(spark, data_dir).raw_by_source()
    tables = {
        "typed_readings": deduplicate_sources(raw).drop("day"),
        "quarantine": filter_invalid_ts_rows(union_sources(raw)),
    }
    return Warehouse(spark, out_dir).replace_all(tables)["typed_readings"]
