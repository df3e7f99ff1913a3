"""Run a corpus job: ``python -m mealmart.llm <job> --data <folder> [--output <folder>]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from mealmart.llm.jobs import JOBS
from mealmart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then write its result or show the first rows."""
    parser = argparse.ArgumentParser(prog="mealmart.llm")
    subparsers = parser.add_subparsers(required=True, dest="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        subparser.add_argument("--output", help="new folder for the result")
    arguments = parser.parse_args(argv)
    result = JOBS[arguments.job](
        SparkSession.getActiveSession() or build_session(), arguments.data
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
