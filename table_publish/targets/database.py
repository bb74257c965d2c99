"""Publish targets backed by a relational database.

Rows are sent over the network once, into the staging table. Backup and publish then run as
transactions inside the database, so readers see an atomic update. By default, existing tables are
truncated and reloaded rather than replaced, which preserves grants, indexes and dependent views.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from table_publish.errors import (
    IncompleteWriteError,
    ConfigurationError,
    UnsupportedTargetError,
)
from table_publish.functions.column_types import (
    SIZED_TEXT_TYPES,
    build_column_types_ddl,
    stored_type,
)
from table_publish.functions.names import column, resolve_column_name
from table_publish.storage import scratch_tables
from table_publish.targets.base import DEFAULT_WRITERS, Role, Target
from table_publish.targets.connection import Database
from table_publish.targets.dialects import identifier
from table_publish.targets.partitioning import PartitionValues
from table_publish.targets.slices import build_slice_predicates

log = logging.getLogger(__name__)

# Prefixes for per-load temporary tables: keys to replace, the next backup, and intermediate rows.
_KEYS = "tmp__k_"
_NEXT_BACKUP = "tmp__b_"
_RELAY = "tmp__r_"


@dataclass(frozen=True)
class DatabaseTarget(Target):
    """A target table in a database. Identifiers are used verbatim and are case-sensitive.

    Construction fails if a name exceeds the database's identifier limit, including with the backup
    prefix, or if `owner` differs from the login user and the database cannot transfer ownership.

    Args:
        max_writers: maximum number of concurrent connections for writing or reading rows.
        owner: the role that will own the tables created by this target.
        readers: the roles granted SELECT on those tables.
        split_by: the integer or string column used to range-partition reads. Defaults to the
            column with the highest cardinality.
        rows_per_commit: approximate number of rows per writer transaction. This bounds how much
            has to be resent after an executor is lost.
        swap_tables: refresh by renaming the tables in one transaction instead of copying rows
            twice. This is fast at any size, but indexes, constraints, views and grants other than
            those above stay with the old table, and the staging table cannot be retained.
        overlap_backup: copy the target's rows to a new table concurrently with the staging write.
            That table then replaces the backup, which views that depend on the backup will block.
    """

    database: Database
    schema: str
    table: str
    max_writers: int = DEFAULT_WRITERS
    owner: str | None = None
    readers: tuple[str, ...] = ()
    split_by: str | None = None
    rows_per_commit: int = 5_000_000
    swap_tables: bool = False
    overlap_backup: bool = False

    def __post_init__(self) -> None:
        if self.max_writers < 1:
            raise ConfigurationError(
                f"max_writers must be at least 1, not {self.max_writers}"
            )
        prefixes = [role.value for role in Role] + [_KEYS, _NEXT_BACKUP, _RELAY]
        self._check_names([self.schema, *(prefix + self.table for prefix in prefixes)])
        if self.owner and not self.database.dialect.set_owner:
            if self.owner.lower() != (self.database.user or "").lower():
                raise ConfigurationError(
                    f"this database cannot give a table the owner {self.owner!r}"
                )

    def exists(self, role: Role = Role.MAIN) -> bool:
        return self.database.has_table(self.schema, role.value + self.table)

    def read(self, role: Role = Role.MAIN) -> DataFrame:
        return self._read(role)

    def peek(self) -> DataFrame:
        return self.database.read(
            f"(SELECT * FROM {self.sql_name()} FETCH FIRST ROW ONLY) t"
        )

    def read_near(
        self, keys_df: DataFrame, partitions: Collection[PartitionValues] | None = None
    ) -> DataFrame:
        """Read the first key column's min/max range if it is an integer, otherwise all rows."""
        key_field = keys_df.schema[0]
        if not isinstance(key_field.dataType, IntegralType):
            return self.read()
        min_key, max_key = keys_df.agg(
            F.min(column(key_field.name)), F.max(column(key_field.name))
        ).first()
        if min_key is None:
            return self.peek().limit(0)
        predicate = f"{identifier(resolve_column_name(self.peek(), key_field.name))} BETWEEN {min_key} AND {max_key}"
        return self._read(Role.MAIN, predicate)

    def distinct_values(self, name: str) -> DataFrame:
        select_list = f"{identifier(name)} AS v"
        if self._is_cut_to_compare(self.peek().schema[name]):
            self._check_key_length(self.sql_name(), name)
            text_expr = self.database.dialect.comparable_text.format(
                value=identifier(name)
            )
            select_list = f"{text_expr} AS v, LENGTH({text_expr}) AS n"
        distinct_df = self.database.read(
            f"(SELECT DISTINCT {select_list} FROM {self.sql_name()}) t"
        )
        return distinct_df.selectExpr("cast(v AS string) AS value").filter(
            "length(value) > 0"
        )

    def stage(self, df: DataFrame, balance: bool = True) -> None:
        """Write `df` to staging. It is always materialized first, so `balance` has no effect."""
        self._create(Role.STAGING.value + self.table, df, like_main=self.exists())
        self.database.transact(*self._grants(self.sql_name(Role.STAGING)))

    def back_up(self) -> None:
        self._copy(Role.MAIN, Role.BACKUP)

    def publish_staging(self) -> None:
        if self.exists():
            self._copy(Role.STAGING, Role.MAIN)
        else:
            self.database.transact(self._rename(self.sql_name(Role.STAGING), Role.MAIN))

    @contextmanager
    def refreshing(self, keep_staging: bool = False) -> Iterator[None]:
        if self.swap_tables:
            yield
            self._swap()
        elif self.overlap_backup:
            with self._backing_up():
                yield
            self.publish_staging()
        else:
            with super().refreshing(keep_staging):
                yield

    def migrate(self, df: DataFrame) -> None:
        """Stage `df` with its own schema and swap it in for the target, as with `swap_tables`."""
        self._create(Role.STAGING.value + self.table, df, like_main=False)
        self.database.transact(*self._grants(self.sql_name(Role.STAGING)))
        self._swap()

    def restore_backup(self) -> None:
        self._copy(Role.BACKUP, Role.MAIN)

    def drop_staging(self) -> None:
        self._drop(Role.STAGING.value + self.table)

    def replace(self, keys_df: DataFrame, df: DataFrame, back_up: bool = False) -> None:
        """Delete the rows that match `keys_df` and insert `df`.

        Only these keys and rows are sent. With an index on the keys, no other rows are scanned.
        """
        main_table = self.sql_name()
        keys_table = identifier(self.schema, _KEYS + self.table)
        try:
            if not self.exists():
                self.stage(df)
                self.publish_staging()
                return
            self._create(_KEYS + self.table, keys_df, like_main=True)
            join_condition = " AND ".join(
                self._matches(keys_table, field) for field in keys_df.schema
            )
            self.stage(df)
            if back_up:
                self.back_up()
            self.database.transact(
                f"DELETE FROM {main_table} WHERE EXISTS (SELECT 1 FROM {keys_table} WHERE {join_condition})",
                f"INSERT INTO {main_table} SELECT * FROM {self.sql_name(Role.STAGING)}",
            )
        finally:
            self._drop(_KEYS + self.table)
            self.drop_staging()

    def overwrite(self, df: DataFrame) -> None:
        """Materialize `df`, then truncate and reload the main table. Only this write is not atomic."""
        with scratch_tables(df.sparkSession, self.rows_per_commit) as materialize:
            materialized_df = materialize(df)
            self.database.transact(f"TRUNCATE TABLE {self.sql_name()}")
            self._fill(self.sql_name(), materialized_df)

    def sql_name(self, role: Role = Role.MAIN) -> str:
        """Return the quoted, schema-qualified table name for `role`."""
        return identifier(self.schema, role.value + self.table)

    def _read(self, role: Role, where: str = "1 = 1") -> DataFrame:
        table_ref = self.database, self.schema, role.value + self.table
        predicates = build_slice_predicates(
            *table_ref, self.max_writers, self.split_by, where
        )
        return self.database.read(self.sql_name(role), predicates)

    def _create(self, name: str, df: DataFrame, like_main: bool) -> None:
        """Write `df` to a new table, using the main table's column types if `like_main` is set.

        The rows are materialized first, so the source is read only once despite counts and
        retries, and concurrent changes to the source do not affect the write.
        """
        table = identifier(self.schema, name)
        self._check_names(df.columns)
        self._drop(name)
        if like_main:
            select_list = ", ".join(map(identifier, df.columns))
            self.database.transact(
                _create_empty_copy_sql(table, self.sql_name(), select_list)
            )
        else:
            self.database.create(df, table, build_column_types_ddl(df.schema))
        with scratch_tables(df.sparkSession, self.rows_per_commit) as materialize:
            self._fill(table, materialize(df))

    def _fill(self, table: str, materialized_df: DataFrame) -> None:
        """Load an empty table, via a temporary table with unsized text if the dialect requires it."""
        if self.database.dialect.takes_sized_nulls or not _has_sized_text(
            self._columns(table)
        ):
            self._send(table, materialized_df)
            return
        temp_table = identifier(self.schema, _RELAY + self.table)
        self._drop(_RELAY + self.table)
        try:
            self.database.create(materialized_df, temp_table)
            self._send(temp_table, materialized_df)
            self.database.transact(f"INSERT INTO {table} SELECT * FROM {temp_table}")
        finally:
            self._drop(_RELAY + self.table)

    def _send(self, table: str, materialized_df: DataFrame) -> None:
        """Load an empty table from Parquet files. Truncate and retry on a row count mismatch.

        Each task commits independently. If its executor is lost just after the commit, the task is
        retried and silently inserts duplicates.
        """
        row_counts = dict(
            materialized_df.groupBy(F.input_file_name()).count().collect()
        )
        expected_count = sum(row_counts.values())
        for _ in range(self.database.attempts):
            for paths in _batch_files(
                row_counts, self.max_writers * self.rows_per_commit
            ):
                batch_df = materialized_df.sparkSession.read.schema(
                    materialized_df.schema
                ).parquet(*paths)
                partition_fn = (
                    batch_df.coalesce
                    if len(paths) <= self.max_writers
                    else batch_df.repartition
                )
                self.database.append(
                    partition_fn(self.max_writers), table, self.max_writers
                )
            actual_count = self.database.count(table)
            if actual_count == expected_count:
                return
            log.warning(
                "%s holds %d rows instead of %d and is emptied",
                table,
                actual_count,
                expected_count,
            )
            self.database.transact(f"TRUNCATE TABLE {table}")
        raise IncompleteWriteError(
            f"{table} could not be filled with exactly {expected_count} rows"
        )

    @contextmanager
    def _backing_up(self) -> Iterator[None]:
        """Copy the main table while the block runs. Replace the backup only if both succeed."""
        temp_name = _NEXT_BACKUP + self.table
        main_table = self.sql_name()
        temp_table = identifier(self.schema, temp_name)
        self._drop(temp_name)
        try:
            self.database.transact(
                _create_empty_copy_sql(temp_table, main_table),
                *self._grants(temp_table),
            )
            with ThreadPoolExecutor(1) as pool:
                insert_sql = f"INSERT INTO {temp_table} SELECT * FROM {main_table}"
                copy_future = pool.submit(self.database.transact, insert_sql)
                yield
                copy_future.result()
            self.database.transact(*self._as_backup(temp_table))
        finally:
            self._drop(temp_name)

    def _swap(self) -> None:
        publish_sql = self._rename(self.sql_name(Role.STAGING), Role.MAIN)
        self.database.transact(*self._as_backup(self.sql_name()), publish_sql)

    def _as_backup(self, table: str) -> list[str]:
        drop_statements = (
            [f"DROP TABLE {self.sql_name(Role.BACKUP)}"]
            if self.exists(Role.BACKUP)
            else []
        )
        return [*drop_statements, self._rename(table, Role.BACKUP)]

    def _copy(self, source: Role, destination: Role) -> None:
        """Overwrite `destination` with the rows of `source` in one transaction."""
        dest_table = self.sql_name(destination)
        source_table = self.sql_name(source)
        create_statements = [
            _create_empty_copy_sql(dest_table, source_table),
            *self._grants(dest_table),
        ]
        if not self.exists(destination):
            setup_statements = create_statements
        elif destination is Role.BACKUP and self._columns(dest_table) != self._columns(
            source_table
        ):
            setup_statements = [f"DROP TABLE {dest_table}", *create_statements]
        else:
            setup_statements = [f"TRUNCATE TABLE {dest_table}"]
        self.database.transact(
            *setup_statements, f"INSERT INTO {dest_table} SELECT * FROM {source_table}"
        )

    def _rename(self, table: str, new_role: Role) -> str:
        new_name = identifier(new_role.value + self.table)
        return self.database.dialect.rename.format(table=table, name=new_name)

    def _columns(self, table: str) -> StructType:
        return self.database.read(table).schema

    def _drop(self, name: str) -> None:
        if self.database.has_table(self.schema, name):
            self.database.transact(f"DROP TABLE {identifier(self.schema, name)}")

    def _grants(self, table: str) -> list[str]:
        set_owner = self.database.dialect.set_owner
        statements = [
            f"GRANT SELECT ON {table} TO {identifier(reader)}"
            for reader in self.readers
        ]
        if self.owner and set_owner:
            statements.append(
                set_owner.format(table=table, owner=identifier(self.owner))
            )
        return statements

    def _matches(self, keys_table: str, key_field: StructField) -> str:
        """Build a null-safe join condition between the main table and `keys_table` for one key."""
        operands = [
            f"{table}.{identifier(key_field.name)}"
            for table in (self.sql_name(), keys_table)
        ]
        condition = " = ".join(operands)
        if self._is_cut_to_compare(key_field):
            self._check_key_length(keys_table, key_field.name)
            text_exprs = (
                self.database.dialect.comparable_text.format(value=operand)
                for operand in operands
            )
            condition = f"{' = '.join(text_exprs)} AND LENGTH({operands[0]}) = LENGTH({operands[1]})"
        # The null check prevents index use, so add it only when there are null keys.
        if self.database.count(f"{keys_table} WHERE {operands[1]} IS NULL"):
            return f"({condition} OR {operands[0]} IS NULL AND {operands[1]} IS NULL)"
        return condition

    def _is_cut_to_compare(self, key_field: StructField) -> bool:
        return bool(self.database.dialect.max_key_chars) and isinstance(
            key_field.dataType, StringType
        )

    def _check_key_length(self, table: str, name: str) -> None:
        limit = self.database.dialect.max_key_chars
        if self.database.count(f"{table} WHERE LENGTH({identifier(name)}) > {limit}"):
            raise UnsupportedTargetError(
                f"a key in {name} is longer than the {limit} that are compared"
            )

    def _check_names(self, names: Iterable[str]) -> None:
        limit = self.database.dialect.max_name_bytes
        for name in names:
            if len(name.encode()) > limit:
                raise ConfigurationError(
                    f"the name {name!r} is longer than the database's {limit} bytes"
                )


def _batch_files(row_counts: dict[str, int], max_rows: int) -> Iterator[list[str]]:
    """Group files into batches of up to `max_rows` rows. A larger file gets its own batch."""
    paths, batch_rows = [], 0
    for uri, row_count in sorted(row_counts.items()):
        if paths and batch_rows + row_count > max_rows:
            yield paths
            paths, batch_rows = [], 0
        paths.append(unquote(uri))
        batch_rows += row_count
    if paths:
        yield paths


def _has_sized_text(schema: StructType) -> bool:
    return any(isinstance(stored_type(field), SIZED_TEXT_TYPES) for field in schema)


def _create_empty_copy_sql(
    table: str, source_table: str, select_list: str = "*"
) -> str:
    return (
        f"CREATE TABLE {table} AS SELECT {select_list} FROM {source_table} WITH NO DATA"
    )
