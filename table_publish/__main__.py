"""Command-line entry point: `spark-submit table_publish/__main__.py key=value ...`."""

from __future__ import annotations

import logging
import sys

from pyspark.sql import SparkSession

from table_publish.arguments import Arguments, run_from_arguments


def main() -> None:
    """Run one export in its own Spark session. Exits with a non-zero status on error."""
    arguments = sys.argv[1:]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    level = logging.DEBUG if Arguments(arguments).switch("debug") else logging.INFO
    logging.getLogger("table_publish").setLevel(level)
    with SparkSession.builder.enableHiveSupport().getOrCreate() as spark:
        run_from_arguments(spark, arguments)


if __name__ == "__main__":
    main()
