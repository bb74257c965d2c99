"""Run a built-in job on a directory of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from table_publish.jobs import (
    audits,
    databases,
    exports,
    increments,
    planning,
    refreshes,
    streams,
    type_maps,
)

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    exports,
    refreshes,
    type_maps,
    databases,
    increments,
    streams,
    audits,
    planning,
)


def discover_jobs() -> dict[str, Job]:
    """Return the functions in the job modules that take (spark, data_dir), keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested job. `--help` lists all jobs."""
    jobs = discover_jobs()
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m table_publish.jobs",
        description=__doc__,
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir", help="the folder that holds one <name>.parquet per table"
    )
    parser.add_argument(
        "output", help="a folder for the result, which must not exist yet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    jobs[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
