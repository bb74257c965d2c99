"""The common interface for all targets. Operators depend only on this interface."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from enum import Enum

from pyspark.sql import DataFrame

from table_publish.targets.partitioning import PartitionValues

# A database allows 100 connections by default, which many exports and readers have to share.
DEFAULT_WRITERS = 5


class Role(Enum):
    """The three tables of a target. Each value is the table name prefix."""

    MAIN = ""
    STAGING = "tmp_"
    BACKUP = "backup_"

    @property
    def label(self) -> str:
        return self.name.lower()


class Target(ABC):
    """A published table with its staging and backup tables.

    Every method that modifies the main table does so atomically. The three table names are fixed,
    so only one job may write to a target at a time.
    """

    schema: str
    table: str

    def name(self, role: Role = Role.MAIN) -> str:
        """Return the unquoted `schema.table` name for `role`."""
        return f"{self.schema}.{role.value}{self.table}"

    @abstractmethod
    def exists(self, role: Role = Role.MAIN) -> bool:
        """Return whether the table for `role` exists."""

    @abstractmethod
    def read(self, role: Role = Role.MAIN) -> DataFrame:
        """Read the table for `role` in parallel."""

    @abstractmethod
    def peek(self) -> DataFrame:
        """Read at most one row of the main table. Accessing the schema reads no rows."""

    @abstractmethod
    def read_near(
        self, keys_df: DataFrame, partitions: Collection[PartitionValues] | None = None
    ) -> DataFrame:
        """Read a superset of the main table rows matching `keys_df`, pruning where it is cheap.

        If all `partition_values` of the keys are known, pass them as `partitions` to avoid a scan.
        """

    @abstractmethod
    def distinct_values(self, column_name: str) -> DataFrame:
        """Return a main table column's distinct non-null, non-empty values as strings in `value`."""

    @abstractmethod
    def stage(self, df: DataFrame, balance: bool = True) -> None:
        """Write a new staging table. If the main table exists, `df` must have its columns."""

    @abstractmethod
    def back_up(self) -> None:
        """Overwrite the backup with the main table's rows."""

    @abstractmethod
    def publish_staging(self) -> None:
        """Overwrite the main table with the staged rows, creating it if needed."""

    @abstractmethod
    def restore_backup(self) -> None:
        """Overwrite the main table with the backup's rows, creating it if needed."""

    @abstractmethod
    def drop_staging(self) -> None:
        """Drop the staging table if it exists."""

    @abstractmethod
    def replace(self, keys_df: DataFrame, df: DataFrame, back_up: bool = False) -> None:
        """Atomically delete the main table rows matching `keys_df` and insert `df`.

        `keys_df` has a subset of the main table's columns and covers every row of `df`. Matching is
        null-safe. Both DataFrames may be evaluated more than once. The main table is created if it
        is missing. With `back_up`, all previous rows are saved to the backup. A key that matches no
        existing row may be omitted if another key with the same `partition_values` is included.
        """

    @abstractmethod
    def migrate(self, df: DataFrame) -> None:
        """Refresh the main table through staging, migrating it to the schema of `df`."""

    def partition_values(self, keys_df: DataFrame) -> tuple[str, ...]:
        """Return SQL expressions for each row's partition values, if `keys_df` determines them."""
        return ()

    @contextmanager
    def refreshing(self, keep_staging: bool = False) -> Iterator[None]:
        """Wrap a staging write. On success, back up the main table and publish the staged rows."""
        yield
        self.back_up()
        self.publish_staging()

    def recover(self) -> None:
        """Restore the main table if an interrupted refresh left it missing.

        A backup without a staging table is not restored: that target was dropped intentionally.
        """
        if not self.exists() and self.exists(Role.STAGING) and self.exists(Role.BACKUP):
            self.restore_backup()
