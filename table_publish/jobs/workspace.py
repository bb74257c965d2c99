"""Isolated schemas, directories and database for a single job run."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from table_publish.functions.names import literal
from table_publish.operators.publish import publish
from table_publish.operators.type_mapping import KEEP_TYPES
from table_publish.storage import qualify_path, shared_folder
from table_publish.targets.catalog import CatalogTarget
from table_publish.targets.connection import Database
from table_publish.targets.database import DatabaseTarget
from table_publish.targets.dialects import identifier
from table_publish.targets.embedded import create_embedded_database
from table_publish.targets.writers import get_max_writers

# Spark config prefix for the job database's `url`, `user` and `password`.
DATABASE_SETTINGS = "spark.table_publish.database"

# Cutoff timestamps for the monthly loads in the ledger's last quarter.
MONTH_STARTS = ("2024-11-01 00:00:00", "2024-12-01 00:00:00")

# Small row groups let several tasks read one partition in parallel.
_ROW_GROUP_BYTES = 8 * 2**20


class Workspace:
    """A new warehouse schema and serving schema in the directory shared by all executors.

    Neither is cleaned up, because the job's result reads from them. `max_writers` applies to the
    workspace's catalog targets. It defaults to no limit, since file writes do not need one.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, max_writers: int | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.max_writers = max_writers
        self._id = uuid.uuid4().hex[:12]
        self.folder = f"{shared_folder(spark)}/job_{self._id}"

    @cached_property
    def warehouse(self) -> str:
        return self._create_schema("warehouse")

    @cached_property
    def serving(self) -> str:
        return self._create_schema("serving")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def table(self, name: str) -> str:
        """Register an input as an external warehouse table and return its qualified name."""
        return self._list_input(name, f"{self.warehouse}.{name}")

    def partitioned_table(self, name: str, *partition_cols: str) -> str:
        """Save an input as a partitioned warehouse table and return its qualified name."""
        table = f"{self.warehouse}.{name}"
        self._partitioned(name, partition_cols).saveAsTable(table)
        return table

    def partitioned_folder(self, name: str, *partition_cols: str) -> str:
        """Write an input to a partitioned directory outside the catalog and return its path."""
        path = f"{self.folder}/{name}"
        self._partitioned(name, partition_cols).save(path)
        return path

    def target(self, name: str, **partitioning: str) -> CatalogTarget:
        """Return a target in the serving schema without creating its table."""
        return CatalogTarget(
            self.spark, self.serving, name, self.max_writers, **partitioning
        )

    def served_accounts(self, name: str = "accounts") -> CatalogTarget:
        """Register the currently served accounts as a target. Their files are never modified."""
        target = self.target(name)
        self._list_input("served_accounts", target.name())
        return target

    def served_accounts_by_month(self) -> CatalogTarget:
        """Copy the currently served accounts to a target partitioned by month.

        Uses a partition expression so that an empty month stays distinct from null.
        """
        target = self.target("accounts", partition_expression="mon")
        publish(self.read("served_accounts"), target, KEEP_TYPES)
        return target

    def owners_accounts(self, name: str = "accounts") -> CatalogTarget:
        """Save the served accounts as an external owner would: plain Spark, monthly partitions."""
        target = self.target(name)
        self._partitioned("served_accounts", ("mon",)).saveAsTable(target.name())
        return target

    def database_target(self, name: str, **options) -> DatabaseTarget:
        """Return a target in a new schema of the configured database (embedded by default)."""
        url, user, password = (
            self.spark.conf.get(f"{DATABASE_SETTINGS}.{key}", None)
            for key in ("url", "user", "password")
        )
        if url is None:
            database = create_embedded_database(
                self.spark, with_grants="readers" in options
            )
        else:
            database = Database(self.spark, url, user, password)
        schema = f"serving_{uuid.uuid4().hex[:12]}"
        database.transact(f"CREATE SCHEMA {identifier(schema)}")
        return DatabaseTarget(
            database, schema, name, get_max_writers(self.spark), **options
        )

    def _create_schema(self, layer: str) -> str:
        schema = f"{layer}_{self._id}"
        location = f"{self.folder}/{layer}"
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {literal(location)}"
        )
        return schema

    def _list_input(self, name: str, table: str) -> str:
        path = qualify_path(self.spark, f"{self.data_dir}/{name}.parquet")
        self.spark.catalog.createTable(table, path, "parquet")
        return table

    def _partitioned(
        self, name: str, partition_cols: tuple[str, ...]
    ) -> DataFrameWriter:
        # Unlike a repartition, a rebalance splits a partition that is too large for one task.
        writer = (
            self.read(name)
            .hint("rebalance", *partition_cols)
            .write.partitionBy(*partition_cols)
        )
        return writer.format("parquet").option("parquet.block.size", _ROW_GROUP_BYTES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def filter_latest_month(accounts: DataFrame) -> DataFrame:
    """Filter the accounts to the latest non-null, non-empty month."""
    latest_month = accounts.filter("mon != ''").select(F.max("mon")).scalar()
    return accounts.filter(F.col("mon") == latest_month)


def between(timestamp_col: str, start: str | None, end: str | None) -> Column:
    """Build the predicate `start <= timestamp_col < end`. Either bound is optional."""
    conditions = [f"{timestamp_col} >= TIMESTAMP_NTZ '{start}'"] if start else []
    conditions += [f"{timestamp_col} < TIMESTAMP_NTZ '{end}'"] if end else []
    return F.expr(" AND ".join(conditions) or "true")
