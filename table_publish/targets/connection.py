"""Relational database access: Spark's JDBC source for data, a direct connection for statements.

Spark offers no way to run several statements in a transaction. This module therefore opens a
connection with the same JDBC driver, in the session's JVM, so Python needs no client library.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from time import sleep
from typing import Any, TypeVar

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from table_publish.errors import (
    DatabaseError,
    ConfigurationError,
    TargetConnectionError,
)
from table_publish.targets.dialects import Dialect, get_dialect

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# SQLSTATE prefixes of retryable errors: connection lost, transaction rolled back, and server
# shutting down or starting up.
_TRANSIENT_SQLSTATE_PREFIXES = ("08", "40", "57P")


@dataclass(frozen=True)
class Database:
    """A database client configured with a JDBC URL, credentials and retry settings.

    Args:
        attempts: the maximum number of attempts on connection failures or transient errors.
        wait_seconds: the delay between attempts.
        batch_size: the number of rows per round trip, for both reads and writes.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    attempts: int = 3
    wait_seconds: float = 10
    batch_size: int = 10_000

    @property
    def dialect(self) -> Dialect:
        return get_dialect(self.url)

    def check_reachable(self) -> None:
        """Raise `TargetConnectionError` unless a connection opens within the allowed attempts."""
        self._run(lambda connection: None)

    def transact(self, *statements: str) -> None:
        """Run the statements in one transaction."""

        def execute_statements(connection: JavaObject) -> None:
            for statement in statements:
                log.debug("running %s", statement)
                connection.createStatement().execute(statement)

        if statements:
            self._run(execute_statements)

    def count(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return self.value(f"SELECT COUNT(*) FROM {table}")

    def value(self, query: str) -> Any:
        """Run a scalar query and return its result."""
        return self._fetch(lambda c: c.createStatement().executeQuery(query), 1)[0][0]

    def has_table(self, schema: str, table: str) -> bool:
        """Return whether a table with exactly this name exists."""

        def table_exists(connection: JavaObject) -> bool:
            result_set = connection.getMetaData().getTables(None, schema, table, None)
            return (schema, table) in _fetch_rows(
                result_set, "TABLE_SCHEM", "TABLE_NAME"
            )

        return self._run(table_exists)

    def access(self, schema: str, table: str) -> tuple[str | None, list[str]]:
        """Return a table's owner and the other roles with read access, inferred from its grants."""
        grants = self._fetch(
            lambda connection: connection.getMetaData().getTablePrivileges(
                None, schema, table
            ),
            *("TABLE_NAME", "PRIVILEGE", "GRANTOR", "GRANTEE"),
        )
        select_grants = [
            (grantor, grantee)
            for name, privilege, grantor, grantee in grants
            if (name, privilege) == (table, "SELECT")
        ]
        owner = select_grants[0][0] if select_grants else None
        return owner, sorted({grantee for _, grantee in select_grants} - {owner})

    def indexes(self, schema: str, table: str) -> list[str]:
        """Return a table's index names."""
        index_rows = self._fetch(
            lambda c: c.getMetaData().getIndexInfo(None, schema, table, False, True),
            "INDEX_NAME",
        )
        return sorted({name for (name,) in index_rows if name})

    def read(self, table: str, conditions: Sequence[str] = ()) -> DataFrame:
        """Read a table or an aliased subquery, using one connection per condition."""
        properties = self._properties(
            fetchsize=self.batch_size, preferTimestampNTZ="true"
        )
        predicates = list(conditions) or None
        return self.spark.read.jdbc(
            self._url, table, predicates=predicates, properties=properties
        )

    def create(
        self, template_df: DataFrame, table: str, column_types: str = ""
    ) -> None:
        """Create an empty table with the schema of `template_df` and any `column_types` overrides."""
        properties = self._properties(createTableColumnTypes=column_types or None)
        template_df.limit(0).write.jdbc(
            self._url, table, mode="error", properties=properties
        )

    def append(self, df: DataFrame, table: str, max_connections: int) -> None:
        """Insert `df` in batches, with one transaction per task."""
        properties = self._properties(
            batchsize=self.batch_size, numPartitions=max_connections
        )
        df.write.jdbc(self._url, table, mode="append", properties=properties)

    @property
    def _url(self) -> str:
        return self.dialect.write_url(self.url)

    def _properties(self, **overrides: object) -> dict[str, str]:
        properties = {
            "driver": self.dialect.driver,
            "user": self.user,
            "password": self.password,
        }
        properties |= {**self.dialect.properties, **overrides}
        return {
            key: str(value) for key, value in properties.items() if value is not None
        }

    def _fetch(
        self, query: Callable[[JavaObject], JavaObject], *columns: str | int
    ) -> list[tuple]:
        return self._run(lambda connection: _fetch_rows(query(connection), *columns))

    def _connect(self) -> JavaObject:
        # Unlike DriverManager, the context class loader can find jars passed with --jars.
        java = self.spark._jvm.java
        try:
            loader = java.lang.Thread.currentThread().getContextClassLoader()
            driver = loader.loadClass(self.dialect.driver).newInstance()
        except Py4JJavaError as error:
            raise ConfigurationError(
                f"add the jar of {self.dialect.driver} to the session"
            ) from error
        properties = java.util.Properties()
        for key, value in self._properties().items():
            properties.setProperty(key, value)
        return driver.connect(self._url, properties)

    def _run(self, operation: Callable[[JavaObject], Result]) -> Result:
        """Run `operation` in a transaction on a new connection, retrying transient failures."""
        attempt = 1
        while True:
            connection = None
            try:
                connection = self._connect()
                connection.setAutoCommit(False)
                result = operation(connection)
                connection.commit()
                return result
            except Py4JJavaError as error:
                reason = error.java_exception.getMessage()
                if attempt >= self.attempts and connection is None:
                    raise TargetConnectionError(
                        f"{attempt} attempts failed: {reason}"
                    ) from error
                if attempt >= self.attempts or not (
                    connection is None or self._passes(error)
                ):
                    raise DatabaseError(reason) from error
                log.warning(
                    "attempt %d of %d failed: %s", attempt, self.attempts, reason
                )
            finally:
                if connection is not None:
                    with suppress(Py4JJavaError):
                        connection.rollback()
                    with suppress(Py4JJavaError):
                        connection.close()
            sleep(self.wait_seconds)
            attempt += 1

    def _passes(self, error: Py4JJavaError) -> bool:
        cause = error.java_exception
        gateway = self.spark.sparkContext._gateway
        if not is_instance_of(gateway, cause, "java.sql.SQLException"):
            return False
        return (cause.getSQLState() or "").startswith(_TRANSIENT_SQLSTATE_PREFIXES)


def get_stored_password(spark: SparkSession, provider: str, alias: str) -> str:
    """Fetch a password from a Hadoop credential store, such as `jceks://hdfs/path/db.jceks`."""
    session_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf = spark._jvm.org.apache.hadoop.conf.Configuration(session_conf)
    hadoop_conf.set("hadoop.security.credential.provider.path", provider)
    password_chars = hadoop_conf.getPassword(alias)
    if password_chars is None:
        raise ConfigurationError(f"the credential store has no entry {alias!r}")
    return spark._jvm.java.lang.String.copyValueOf(password_chars)


def _fetch_rows(result_set: JavaObject, *columns: str | int) -> list[tuple[Any, ...]]:
    rows = []
    while result_set.next():
        rows.append(tuple(result_set.getObject(column) for column in columns))
    return rows
