"""Tests specific to database targets. All URLs, roles and passwords are dummy values."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from table_publish import (
    Database,
    DatabaseTarget,
    Role,
    map_types,
    overwrite_in_place,
    publish,
    replace_values,
)
from table_publish.errors import (
    ConversionError,
    DatabaseError,
    IncompleteWriteError,
    SchemaMismatchError,
    ConfigurationError,
    TargetConnectionError,
    UnsupportedTargetError,
)
from table_publish.functions.column_types import build_column_types_ddl
from table_publish.storage import shared_folder
from table_publish.targets.dialects import POSTGRESQL, get_dialect
from tests.support import bag, create_df

SCHEMA = "id bigint, note string"
OLD_ROWS = [(1, "a"), (2, "")]


@pytest.fixture
def target(database, schema) -> DatabaseTarget:
    return DatabaseTarget(database, schema, "t")


@pytest.fixture
def appends(monkeypatch) -> list[list[int]]:
    """Record the row count per partition (one connection each) for every bulk write."""
    partition_sizes = []
    original_append = Database.append

    def spy_append(self, df, *args):
        partition_sizes.append(
            [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
        )
        original_append(self, df, *args)

    monkeypatch.setattr(Database, "append", spy_append)
    return partition_sizes


@pytest.mark.parametrize(
    ("given", "added"),
    [
        ("", "?prepareThreshold=0"),
        ("?ssl=true", "&prepareThreshold=0"),
        ("?prepareThreshold=3", ""),
    ],
)
def test_postgresql_write_url_adds_prepare_threshold_if_missing(given, added):
    url = f"jdbc:postgresql://db.example.invalid/marts{given}"
    assert get_dialect(url).write_url(url) == url + added


def test_unknown_dialect_or_missing_driver_raises_configuration_error(spark):
    for url in (
        "jdbc:other://db.example.invalid",
        "jdbc:postgresql://db.example.invalid/marts",
    ):
        with pytest.raises(ConfigurationError):
            Database(spark, url, attempts=1).check_reachable()


def test_repr_does_not_expose_password(spark):
    database = Database(spark, "jdbc:derby:x;password=made-up", "loader", "made-up")
    assert "made-up" not in repr(DatabaseTarget(database, "s", "t"))


def test_unreachable_database_fails_after_three_attempts(spark, monkeypatch):
    retry_delays = []
    monkeypatch.setattr("table_publish.targets.connection.sleep", retry_delays.append)
    with pytest.raises(TargetConnectionError, match="3 attempts"):
        Database(spark, "jdbc:derby:memory:absent").check_reachable()
    assert retry_delays == [10, 10]


def test_table_names_are_matched_exactly(spark, target):
    publish(create_df(spark, OLD_ROWS, SCHEMA), replace(target, table='a"x b'))
    assert replace(target, table='a"x b').exists()
    assert not any(
        replace(target, table=name).exists() for name in ('a"_ b', 'A"X B', "%")
    )


def test_publish_rolls_back_on_constraint_violation(spark, target):
    publish(create_df(spark, OLD_ROWS, SCHEMA), target)
    target.database.transact(
        f'CREATE UNIQUE INDEX "once" ON {target.sql_name()} ("id")'
    )
    with pytest.raises(DatabaseError, match="duplicate"):
        publish(create_df(spark, [(3, "x"), (3, "y")], SCHEMA), target)
    assert bag(target.read()) == bag(OLD_ROWS)
    assert not target.exists(Role.STAGING)


def test_table_swap_rotates_backup_and_preserves_grants(spark, target):
    target = replace(target, swap_tables=True, readers=("REPORTING",))
    for rows in ([], OLD_ROWS, OLD_ROWS[:1]):
        publish(create_df(spark, rows, SCHEMA), target)
    assert (bag(target.read()), bag(target.read(Role.BACKUP))) == (
        bag(OLD_ROWS[:1]),
        bag(OLD_ROWS),
    )
    assert replace(target.database, user="reporting").count(target.sql_name()) == 1
    assert not target.exists(Role.STAGING)


def test_table_swap_rolls_back_when_last_step_fails(spark, target):
    target = replace(target, swap_tables=True)
    for rows in (OLD_ROWS, OLD_ROWS[:1]):
        publish(create_df(spark, rows, SCHEMA), target)
    with pytest.raises(DatabaseError, match="tmp_t"):
        with target.refreshing():
            target.drop_staging()
    assert (bag(target.read()), bag(target.read(Role.BACKUP))) == (
        bag(OLD_ROWS[:1]),
        bag(OLD_ROWS),
    )


def test_select_is_granted_only_to_configured_readers(spark, target):
    target = replace(target, readers=("REPORTING",))
    publish(create_df(spark, OLD_ROWS, SCHEMA), target)
    publish(create_df(spark, OLD_ROWS, SCHEMA), target, keep_staging=True)
    for role in Role:
        assert (
            replace(target.database, user="reporting").count(target.sql_name(role)) == 2
        )
        with pytest.raises(DatabaseError, match="permission"):
            replace(target.database, user="stranger").count(target.sql_name(role))


def test_publish_is_atomic_for_concurrent_readers(spark, target):
    publish(spark.range(3_000), target)
    finished = threading.Event()

    def poll_row_counts() -> set[int]:
        counts = set()
        while not finished.is_set():
            counts.add(target.database.count(target.sql_name()))
        return counts

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(poll_row_counts)
        try:
            publish(spark.range(20_000), target)
        finally:
            finished.set()
    assert {3_000} <= future.result() <= {3_000, 20_000}


def test_write_uses_at_most_five_connections(spark, target, appends):
    publish(spark.range(0, 1_000, 1, 20), target)
    assert appends == [[200] * 5]


def test_large_load_respects_rows_per_commit(spark, target, appends):
    df = spark.range(0, 1_000, 1, 2)
    publish(df, replace(target, max_writers=2, rows_per_commit=125))
    assert appends == [[125, 125]] * 4
    assert bag(target.read()) == bag(df)
    assert not list(Path(urlparse(shared_folder(spark)).path).glob("scratch/*"))


@pytest.mark.parametrize("faulty_writes", [1, 3])
def test_duplicates_from_task_retries_are_never_published(
    spark, target, monkeypatch, faulty_writes
):
    original_append = Database.append
    faults = iter(range(faulty_writes))

    def append_with_task_retry(self, df, *args):
        original_append(self, df, *args)
        if next(faults, None) is not None:
            original_append(self, df.limit(1), *args)

    monkeypatch.setattr(Database, "append", append_with_task_retry)
    if faulty_writes < target.database.attempts:
        publish(create_df(spark, OLD_ROWS, SCHEMA), target)
        assert bag(target.read()) == bag(OLD_ROWS)
    else:
        with pytest.raises(IncompleteWriteError):
            publish(create_df(spark, OLD_ROWS, SCHEMA), target)
        assert not target.exists()


def test_partitioned_read_is_complete_and_balanced_with_outliers(spark, target):
    key_expr = f"CASE id WHEN 0 THEN NULL WHEN 1 THEN {2**63 - 1} WHEN 2 THEN {-(2**63)} ELSE id END"
    df = spark.range(10_000).selectExpr("int(id % 2) AS flag", f"{key_expr} AS key")
    publish(df, target)
    partition_sizes = [
        n for _, n in target.read().groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 5 and max(partition_sizes) < 3_000
    assert bag(target.read()) == bag(df)
    assert bag(target.read().filter("flag = 1")) == bag(df.filter("flag = 1"))


@pytest.mark.parametrize("hot", ["7", "NULL"])
@pytest.mark.parametrize("count", [500, 20_000])
def test_partitioned_read_is_balanced_with_skewed_key(spark, target, hot, count):
    df = spark.range(count).selectExpr("id", f"if(id % 2 = 0, {hot}, id) AS key")
    publish(df, target)
    result_df = replace(target, split_by="key").read()
    partition_sizes = [
        n for _, n in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 5 and max(partition_sizes) < count / 4
    assert bag(result_df) == bag(df)


def test_rejects_identifiers_over_length_limit(spark, target):
    postgres_db = Database(spark, "jdbc:postgresql://db.example.invalid/marts")
    DatabaseTarget(postgres_db, "s", "t" * 56)
    for schema, table in [("s", "t" * 57), ("s", "я" * 29), ("s" * 64, "t")]:
        with pytest.raises(ConfigurationError, match="63 bytes"):
            DatabaseTarget(postgres_db, schema, table)
    with pytest.raises(ConfigurationError, match="128 bytes"):
        publish(spark.range(1).toDF("c" * 129), target)


def test_rejects_unsupported_owner_change(target):
    replace(target, owner=target.database.user)
    with pytest.raises(ConfigurationError, match="owner 'admin'"):
        replace(target, owner="admin")


def test_long_keys_are_compared_in_full_or_rejected(spark, target):
    max_length_key = "k" * 32_672
    df = create_df(spark, [(1, "k" * 32_672 + "a")], SCHEMA)
    publish(df, target)
    replace_values(df, target, "note", [max_length_key])
    with pytest.raises(UnsupportedTargetError, match="longer"):
        replace_values(df, target, "note", [max_length_key + "b"])
    with pytest.raises(UnsupportedTargetError, match="longer"):
        target.distinct_values("note")
    assert bag(target.read()) == bag(df)


def test_backup_overlaps_staging_and_failure_preserves_previous_backup(
    spark, target, monkeypatch
):
    target = replace(target, overlap_backup=True)
    original_transact = Database.transact
    original_append = Database.append
    backup_copied = threading.Event()
    publish(create_df(spark, OLD_ROWS, SCHEMA), target)

    def transact_and_signal_backup(self, *statements):
        original_transact(self, *statements)
        if statements and statements[0].startswith("INSERT"):
            backup_copied.set()

    def append_after_backup(self, *args):
        assert backup_copied.wait(30)
        original_append(self, *args)

    monkeypatch.setattr(Database, "transact", transact_and_signal_backup)
    monkeypatch.setattr(Database, "append", append_after_backup)
    publish(create_df(spark, OLD_ROWS[:1], SCHEMA), target)
    with pytest.raises(ConversionError):
        publish(create_df(spark, [("x", "y")], "id string, note string"), target)
    assert (bag(target.read()), bag(target.read(Role.BACKUP))) == (
        bag(OLD_ROWS[:1]),
        bag(OLD_ROWS),
    )


def test_partitioned_read_supports_string_columns(spark, target):
    edge_cases = [None, "", " ", "it's", "\\", "5 ", "Я", "long" * 10_000]
    df = create_df(
        spark, [(None, text) for text in edge_cases], "none int, note string"
    )
    df = df.union(spark.range(5_000).selectExpr("NULL", "id || '\\'; --'"))
    publish(df, target)
    partition_sizes = [
        n for _, n in target.read().groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 5 and max(partition_sizes) < 1_500
    assert bag(target.read()) == bag(df)
    assert bag(replace(target, split_by="none").read()) == bag(df)
    with pytest.raises(ConfigurationError, match="to split by"):
        replace(target, split_by="absent").read()


def test_overwrite_validates_schema_and_values_before_deleting_rows(spark, target):
    publish(create_df(spark, OLD_ROWS, SCHEMA), target)
    target.database.transact(f'CREATE INDEX "by_id" ON {target.sql_name()} ("id")')
    with pytest.raises(SchemaMismatchError):
        overwrite_in_place(create_df(spark, [(1,)], "id int"), target)
    with pytest.raises(ConversionError):
        overwrite_in_place(
            create_df(spark, [("x", "y")], "id string, note string"), target
        )
    assert bag(target.read()) == bag(OLD_ROWS)
    overwrite_in_place(create_df(spark, [("7", "y")], "id string, note string"), target)
    assert bag(target.read()) == bag([(7, "y")])
    assert target.database.indexes(target.schema, "t") == ["by_id"]
    assert not target.exists(Role.BACKUP)


def test_table_can_be_overwritten_from_itself(spark, target):
    publish(create_df(spark, OLD_ROWS * 2, SCHEMA), target)
    overwrite_in_place(target.read().distinct(), target)
    assert bag(target.read()) == bag(OLD_ROWS)


@pytest.mark.parametrize("balance", [True, False])
def test_source_is_evaluated_once(spark, target, balance):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(batch.num_rows)
            yield batch

    publish(
        spark.range(0, 100, 1, 2).mapInArrow(count_rows, "id bigint"),
        target,
        balance=balance,
    )
    assert rows_evaluated.value == 100


def test_spark_generates_expected_postgresql_column_types(spark):
    expected_types = {
        "int2": "SMALLINT",
        "integer": "INTEGER",
        "int8": "BIGINT",
        "real": "FLOAT4",
        "float": "FLOAT8",
        "numeric(18, 2)": "NUMERIC(18,2)",
        "bool": "BOOLEAN",
        "text": "TEXT",
        "varchar(64)": "VARCHAR(64)",
        "bytea": "BYTEA",
        "date": "DATE",
        "timestamptz": "TIMESTAMP WITH TIME ZONE",
        "timestamp without time zone": "TIMESTAMP",
    }
    source_df = create_df(
        spark, [], ", ".join(f"`{name}` string" for name in expected_types)
    )
    mapped_df = map_types(
        source_df, "; ".join(f"{name}: {name}" for name in expected_types)
    )
    jvm_sql = spark._jvm.org.apache.spark.sql
    columns_ddl = jvm_sql.execution.datasources.jdbc.JdbcUtils.schemaString(
        jvm_sql.jdbc.JdbcDialects.get(POSTGRESQL.url_prefix),
        mapped_df._jdf.schema(),
        False,
        spark._jvm.scala.Some(build_column_types_ddl(mapped_df.schema)),
    )
    assert columns_ddl.strip().split(" , ") == [
        f'"{name}" {ddl}' for name, ddl in expected_types.items()
    ]


def test_publish_and_backup_issue_expected_postgresql_statements():
    class FakeDatabase:
        dialect, tables, transactions = POSTGRESQL, {"tmp_t"}, []

        def has_table(self, schema: str, table: str) -> bool:
            return table in self.tables

        def transact(self, *statements: str) -> None:
            self.transactions.append(list(statements))

    fake_db = FakeDatabase()
    target = DatabaseTarget(fake_db, "s", "t", owner="admin", readers=("Reader",))
    target.publish_staging()
    fake_db.tables.add("t")
    target.back_up()
    target.publish_staging()
    assert fake_db.transactions == [
        ['ALTER TABLE "s"."tmp_t" RENAME TO "t"'],
        [
            'CREATE TABLE "s"."backup_t" AS SELECT * FROM "s"."t" WITH NO DATA',
            'GRANT SELECT ON "s"."backup_t" TO "Reader"',
            'ALTER TABLE "s"."backup_t" OWNER TO "admin"',
            'INSERT INTO "s"."backup_t" SELECT * FROM "s"."t"',
        ],
        ['TRUNCATE TABLE "s"."t"', 'INSERT INTO "s"."t" SELECT * FROM "s"."tmp_t"'],
    ]
