"""Shared test helpers."""

from __future__ import annotations

import math
import os
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def data_dir(scale: str) -> str:
    """Return the directory under TEST_DATA_DIR for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_local_session(base_dir: Path, catalog: str = "in-memory") -> SparkSession:
    """Start a local session with all files under `base_dir` and up to two attempts per task."""
    config = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={base_dir / 'derby.log'}",
        "spark.buffer.pageSize": "1m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.catalogImplementation": catalog,
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "shared"),
    }
    spark = SparkSession.builder.master("local[*, 2]").config(map=config).getOrCreate()
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stages(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each job's final stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    task_counts += [
        tracker.getStageInfo(n).numTasks
        for n in sorted(max(job.stageIds) for job in jobs)
    ]


def create_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `tables_dir`."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def bag(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_matches_sql(result_df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that `result_df` has the same column names, types and rows as the DuckDB query."""
    actual = result_df.toArrow()
    expected = connect_duckdb(tables_dir).sql(sql).to_arrow_table()
    assert _columns(actual) == _columns(expected)
    actual_rows = bag(actual)
    expected_rows = bag(expected)
    extra = list((actual_rows - expected_rows).items())[:3]
    missing = list((expected_rows - actual_rows).items())[:3]
    assert not extra and not missing, f"surplus: {extra}, missing: {missing}"


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString()


def explain_plan(rows: DataFrame) -> str:
    """Return the formatted plan, including each operator's columns, without executing it."""
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def count_shuffles(rows: DataFrame, column_name: str) -> int:
    """Count the shuffles in the DataFrame's plan whose input includes `column_name`."""
    return len(
        re.findall(rf"\) Exchange\nInput .*\b{column_name}#", explain_plan(rows))
    )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value: object) -> object:
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value
