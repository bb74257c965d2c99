"""Shared fixtures: one SparkSession for the suite, and fresh schemas and targets for each test."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from table_publish import CatalogTarget, Database, DatabaseTarget, Target
from table_publish.functions.names import literal
from table_publish.targets.embedded import create_embedded_database
from tests.odd_tables import write_edge_case_tables
from tests.support import create_local_session, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = create_local_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset, with edge-case rows added to each table."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd_tables"))


@pytest.fixture(scope="session")
def database(spark) -> Database:
    return create_embedded_database(spark, with_grants=True)


@pytest.fixture
def schema(spark, tmp_path) -> str:
    """Create a catalog schema whose location needs escaping."""
    name = f"test_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE SCHEMA {name} LOCATION {literal(str(tmp_path / 'a b%41'))}")
    return name


@pytest.fixture
def inserted(spark, monkeypatch) -> Iterator[list[DataFrame]]:
    """Capture DataFrames inserted into catalog tables, disabling auto-broadcast to mimic large joins."""
    captured_dfs = []
    original_insert = DataFrameWriter.insertInto

    def record_insert(writer: DataFrameWriter, name: str) -> None:
        captured_dfs.append(writer._df)
        original_insert(writer, name)

    monkeypatch.setattr(DataFrameWriter, "insertInto", record_insert)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield captured_dfs


@pytest.fixture(params=["catalog", "partitioned", "database"])
def make_target(request, spark, schema, database) -> Callable[..., Target]:
    """Return a factory parametrized by target type. Only the partitioned type uses `partition_by`."""

    def create_target(table: str = "t", partition_by: str | None = None) -> Target:
        if request.param == "database":
            return DatabaseTarget(database, schema, table, max_writers=2)
        partition_expr = partition_by if request.param == "partitioned" else None
        return CatalogTarget(
            spark, schema, table, None, partition_expression=partition_expr
        )

    return create_target
