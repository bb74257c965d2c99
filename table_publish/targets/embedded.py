"""An embedded database for local sessions, used instead of a server in trial runs and tests."""

from __future__ import annotations

import uuid
from contextlib import suppress

from pyspark.sql import SparkSession

from table_publish.errors import ConfigurationError, TargetConnectionError
from table_publish.targets.connection import Database

_OWNER = "publisher"


def create_embedded_database(
    spark: SparkSession, with_grants: bool = False
) -> Database:
    """Create an empty in-memory Derby database in the session's JVM.

    It opens no port, so other processes cannot connect, and it is discarded when the JVM exits.
    """
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ConfigurationError(
            "executors cannot reach an embedded database: give a database address"
        )
    system = spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    database = Database(spark, f"{url};create=true", _OWNER, wait_seconds=0)
    if with_grants:
        setting = "'derby.database.sqlAuthorization', 'true'"
        database.transact(f"CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY({setting})")
        # The setting requires a restart. Derby reports a shutdown as a connection failure.
        with suppress(TargetConnectionError):
            Database(
                spark, f"{url};shutdown=true", _OWNER, attempts=1
            ).check_reachable()
    return database
