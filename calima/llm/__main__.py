"""Run one corpus job from the command line and store its result."""

import argparse
import inspect
from collections.abc import Sequence

from calima.jobs import discover_jobs
from calima.llm import jobs
from calima.session import get_cluster_session, get_local_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = discover_jobs(jobs)
    parser = argparse.ArgumentParser(prog="python -m calima.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--out",
        required=True,
        help="new folder for the result, and for the archive if one is written",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of the cluster",
    )
    arguments = parser.parse_args(argv)

    spark = (
        get_local_session(arguments.local) if arguments.local else get_cluster_session()
    )
    job = jobs_by_name[arguments.job]
    options = (
        {"out_dir": f"{arguments.out}/archive"}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    job(spark, arguments.data, **options).write.parquet(f"{arguments.out}/result")


if __name__ == "__main__":
    main()
