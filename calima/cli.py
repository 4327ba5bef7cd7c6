"""Command-line interface to list jobs, run a job, or refresh a report from a saved download."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from calima.jobs import all_jobs
from calima.measures import SOURCES
from calima.plans.refresh import refresh_download
from calima.session import get_cluster_session, get_local_session
from calima.sources.responses import find_ragged_arrays
from calima.sources.warehouse import Warehouse
from calima.workflows.publishing import NotPublishedError

logger = logging.getLogger("calima")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 1 if publishing was rejected or blocked, otherwise 0."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except NotPublishedError as error:
        logger.error("%s", error)
        return 1
    return 0


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    job = all_jobs()[arguments.job]
    available_options = {
        "out_dir": arguments.out,
        "today": arguments.today,
        "focus_city": arguments.focus_city,
        "strict": True,
        "buckets": arguments.buckets,
        "partition_by": arguments.partition_by,
    }
    job_params = inspect.signature(job).parameters
    options = {
        name: value
        for name, value in available_options.items()
        if value and name in job_params
    }
    result = job(spark, arguments.data, **options)
    if arguments.out:
        result = (
            Warehouse(spark, arguments.out)
            .folder("results")
            .replace(arguments.job, result)
        )
    result.show(truncate=40)


def _refresh_download(arguments: argparse.Namespace) -> None:
    files = {source: getattr(arguments, source) for source in SOURCES}
    settings = arguments.started_at, arguments.focus_city, arguments.network_id
    refresh = refresh_download(
        _create_session(arguments), files, arguments.cities, arguments.out, *settings
    )
    response_log = refresh.read("response_log").drop("run_id")
    response_log.show()
    if not response_log.filter("status = 'ragged'").isEmpty():
        find_ragged_arrays(refresh.archive.responses, refresh.archive.run_cities).drop(
            "run_id"
        ).show()
    refresh.read("rule_results").orderBy("position").drop("run_id").show()
    for failure in refresh.failure_reasons().collect():
        logger.error("%s: %s", failure.source or "quality gate", failure.reason)
    refresh.signal_failures(strict=True)


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return (
        get_local_session(arguments.local) if arguments.local else get_cluster_session()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="calima", description="Air-quality and weather analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = subparsers.add_parser("run", help="run a job over the input tables")
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--out", help="folder for the job's tables; its result goes to results/<job>"
    )
    run.add_argument(
        "--today",
        type=date.fromisoformat,
        help="the day to judge freshness by; default today",
    )
    run.add_argument(
        "--buckets",
        type=int,
        help="into how many buckets of cities a new merged table is split",
    )
    run.add_argument(
        "--partition-by",
        nargs="+",
        metavar="COLUMN",
        help="how to partition the hourly table",
    )
    run.set_defaults(command=_run_job)

    refresh = subparsers.add_parser(
        "refresh", help="publish a report from one saved download"
    )
    for source in SOURCES:
        refresh.add_argument(
            f"--{source}", required=True, help=f"JSON file with the {source} response"
        )
    refresh.add_argument(
        "--cities", required=True, help="JSON file with the cities, in request order"
    )
    refresh.add_argument(
        "--out",
        required=True,
        help="folder for the model tables and the published report",
    )
    refresh.add_argument(
        "--started-at",
        type=datetime.fromisoformat,
        help="local time of the download; default now, or the start of an unfinished refresh of the same files",
    )
    refresh.add_argument(
        "--network-id",
        type=int,
        default=1,
        help="the network whose report this is; default 1",
    )
    refresh.set_defaults(command=_refresh_download)

    for command in (run, refresh):
        command.add_argument(
            "--focus-city", help="the city whose NO2 the headline quotes"
        )
        command.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine instead of the cluster",
        )
    return parser
