"""Jobs that run the end-to-end pipeline from saved downloads to published reports."""

import hashlib
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calima.runtime import create_local_df
from calima.sources.response_files import read_city_list, read_download
from calima.sources.tables import SCHEMAS, Tables
from calima.sources.warehouse import Warehouse
from calima.workflows.journal import Journal
from calima.workflows.outcomes import failure_reasons
from calima.workflows.refresh import Archive, Refresh, compute_fingerprint

# Used when the start time isn't known yet, so that a download is identified by its files alone.
_PLACEHOLDER_TIME = datetime(2000, 1, 1)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    focus_city: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Replay every saved download through the load, model, rule and gate steps, and return each run's outcome.

    Failed runs are logged. With ``strict`` they also raise, after all successful runs have been published.
    """
    refresh = _build_refresh(
        Tables(spark, data_dir), Warehouse(spark, out_dir), focus_city
    )
    refresh.run()
    refresh.signal_failures(strict)
    return refresh.outcomes()


def published_state_after_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    focus_city: str | None = None,
) -> DataFrame:
    """Run a refresh and return the published city rankings from each network's latest successful run."""
    refresh = _build_refresh(
        Tables(spark, data_dir), Warehouse(spark, out_dir), focus_city
    )
    refresh.run()
    rankings = refresh.reports.read("city_summary")
    key_cols = ["network_id", "city"]
    return rankings.select(*key_cols, *rankings.drop(*key_cols, "started_at").columns)


def resume_interrupted_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    focus_city: str | None = None,
) -> DataFrame:
    """Test recovery: stop a refresh just before publishing, restart it and return the published timelines."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    _build_refresh(tables, warehouse, focus_city).run(stop_after="write_reports")
    restarted = _build_refresh(tables, warehouse, focus_city)
    restarted.run()
    return restarted.reports.read("pm10_timeline").select(
        "network_id", "city", "day", "run_id", "pm10", "in_episode"
    )


def run_failure_reasons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Do a dry run without publishing, and return why each failing download would be rejected or blocked."""
    dry_run = _build_refresh(
        Tables(spark, data_dir), Warehouse(spark, out_dir).folder("dry_run")
    )
    return failure_reasons(dry_run.run(stop_after="judge").read)


def refresh_download(
    spark: SparkSession,
    files: Mapping[str, str],
    city_list: str,
    out_dir: str,
    started_at: datetime | None = None,
    focus_city: str | None = None,
    network_id: int = 1,
) -> Refresh:
    """Refresh one network's report from a single download: one JSON file per source and the requested city list.

    ``started_at`` defaults to now, or to the start time of an unfinished refresh of the same files.
    """

    def build_archive(start_time: datetime) -> Archive:
        run_id = int.from_bytes(
            hashlib.sha256(f"{network_id} {start_time}".encode()).digest()[:7]
        )
        return Archive(
            create_local_df(
                spark, [(run_id, network_id, start_time)], SCHEMAS["fetch_runs"]
            ),
            read_city_list(spark, city_list).withColumn(
                "run_id", F.lit(run_id).cast("bigint")
            ),
            read_download(spark, files, run_id),
        )

    warehouse = Warehouse(spark, out_dir)
    fingerprint = compute_fingerprint(
        build_archive(started_at or _PLACEHOLDER_TIME).digests()
    )
    journal = Journal(
        warehouse.location("downloads"), fingerprint, closing_step="refresh"
    )
    run_started_at = datetime.fromisoformat(
        journal.note("started_at", str(started_at or datetime.now()))
    )
    refresh = Refresh(build_archive(run_started_at), warehouse, focus_city)
    journal.once("refresh", refresh.run)
    return refresh


def _build_refresh(
    tables: Tables, warehouse: Warehouse, focus_city: str | None = None
) -> Refresh:
    return Refresh(
        Archive(tables["fetch_runs"], tables["run_cities"], tables["responses"]),
        warehouse,
        focus_city,
    )
