"""Tests specific to catalog targets: zero-copy swaps, crash recovery and file cleanup."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from itertools import count
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from table_publish import (
    KEEP_TYPES,
    CatalogTarget,
    Role,
    migrate,
    publish,
    replace_values,
    restore,
    upsert,
)
from table_publish.errors import (
    ConversionError,
    PartitionError,
    ConfigurationError,
    ConcurrentLoadError,
    UnsupportedTargetError,
)
from table_publish.jobs.read_back import count_rows_by_writer
from table_publish.sources.catalog import describe_table
from table_publish.storage import remove_owned_folder, shared_folder, list_subfolders
from table_publish.targets.catalog_tables import Table
from table_publish.targets.writers import split_into_waves
from tests.support import bag, create_df, explain_plan, count_shuffles, stages

SCHEMA = "id bigint, mon string"
OLD_ROWS = [(1, "a"), (2, "b"), (3, "c")]


class SimulatedCrash(BaseException):
    """Simulates a killed job. Extends BaseException to bypass cleanup in error handlers."""


@contextmanager
def watching_the_catalog(watch: Callable[[str], None]) -> Iterator[None]:
    """Call `watch` with each SQL statement and direct catalog change before it executes."""
    original_sql = SparkSession.sql
    original_change = Table._change

    def patched_sql(session: SparkSession, statement: str):
        watch(statement)
        return original_sql(session, statement)

    def patched_change(table: Table, method_name: str, *args) -> None:
        watch(f"ALTER {table.name} BY {method_name}")
        original_change(table, method_name, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SparkSession, "sql", patched_sql)
        patch.setattr(Table, "_change", patched_change)
        yield


def crash_after(max_changes: int) -> Callable[[str], None]:
    ddl_counter = count()

    def maybe_crash(statement: str) -> None:
        if (
            statement.startswith(("CREATE", "ALTER", "DROP"))
            and next(ddl_counter) >= max_changes
        ):
            raise SimulatedCrash

    return maybe_crash


def table_files(target: CatalogTarget, role: Role = Role.MAIN) -> set[str]:
    uris = target.spark.table(target.name(role)).inputFiles()
    return {unquote(urlparse(uri).path) for uri in uris}


def files_on_disk(directory: Path) -> set[str]:
    return set(map(str, directory.rglob("*.parquet")))


def test_refresh_is_zero_copy_and_retains_retired_files_for_grace_period(
    spark, schema, tmp_path
):
    target = CatalogTarget(spark, schema, "t", max_writers=1)
    files_by_load = []
    for _ in range(3):
        publish(create_df(spark, OLD_ROWS, SCHEMA), target)
        files_by_load.append(table_files(target))
    assert table_files(target, Role.BACKUP) == files_by_load[1]
    assert target.remove_retired(grace_seconds=3600) == []
    assert files_on_disk(tmp_path) == set.union(*files_by_load)
    assert len(target.remove_retired(grace_seconds=0)) == 1
    assert files_on_disk(tmp_path) == files_by_load[1] | files_by_load[2]


@pytest.fixture(params=["", "PARTITIONED BY (mon)"], ids=["plain", "partitioned"])
def owners_table(request, spark, schema) -> CatalogTarget:
    """Return a user-created managed table, refreshed once from OLD_ROWS to a single new row."""
    spark.sql(f"CREATE TABLE {schema}.t ({SCHEMA}) USING parquet {request.param}")
    create_df(spark, OLD_ROWS, SCHEMA).write.insertInto(f"{schema}.t")
    target = CatalogTarget(spark, schema, "t")
    publish(create_df(spark, [(9, "a")], SCHEMA), target, keep_staging=True)
    return target


@pytest.mark.parametrize("restored", [False, True])
@pytest.mark.parametrize(
    "statement", ["INSERT OVERWRITE {} VALUES (0, 'a')", "DROP TABLE {}"]
)
def test_backup_survives_target_overwrite_or_drop(
    spark, owners_table, restored, statement
):
    if restored:
        restore(owners_table)
    spark.sql(statement.format(owners_table.name()))
    assert bag(spark.newSession().table(owners_table.name(Role.BACKUP))) == bag(
        OLD_ROWS
    )


def test_retained_staging_table_shares_no_files_with_target(spark, owners_table):
    assert bag(owners_table.read(Role.STAGING)) == bag([(9, "a")])
    spark.sql(f"INSERT OVERWRITE {owners_table.name(Role.STAGING)} VALUES (0, 'a')")
    assert bag(spark.newSession().table(owners_table.name())) == bag([(9, "a")])


def test_partial_upsert_backup_shares_no_files_with_target(spark, schema):
    target, rejects = (
        CatalogTarget(spark, schema, name, None, "mon") for name in ("t", "r")
    )
    publish(create_df(spark, OLD_ROWS, SCHEMA), target)
    upsert(create_df(spark, [(9, "a")], SCHEMA), target, rejects, ["id", "mon"])
    assert bag(target.read(Role.BACKUP)) == bag(OLD_ROWS)
    assert table_files(target).isdisjoint(table_files(target, Role.BACKUP))


def test_previous_run_folders_are_listed_but_not_removed(
    spark, schema, tmp_path, monkeypatch
):
    target = CatalogTarget(spark, schema, "t", max_writers=1)
    publish(create_df(spark, OLD_ROWS, SCHEMA), target)
    [old_file] = table_files(target)
    monkeypatch.setattr("table_publish.storage._own_folders", set())
    for _ in range(3):
        publish(create_df(spark, OLD_ROWS, SCHEMA), target)
    target.remove_retired(grace_seconds=0)
    [retired_dir] = target.retired_folders()
    assert retired_dir == f"file:{Path(old_file).parent}"
    with pytest.raises(ValueError, match="not made by this run"):
        remove_owned_folder(spark, retired_dir)
    assert files_on_disk(tmp_path) == {old_file} | table_files(target) | table_files(
        target, Role.BACKUP
    )


def test_failed_load_cleans_up_its_folder(spark, schema, tmp_path):
    with pytest.raises(ConversionError):
        publish(
            create_df(spark, OLD_ROWS, SCHEMA),
            CatalogTarget(spark, schema, "t", None),
            "mon: int",
        )
    assert not list(tmp_path.glob("*/_loads/t/*"))


def test_does_not_publish_staging_table_from_concurrent_load(
    spark, schema, monkeypatch
):
    target = CatalogTarget(spark, schema, "t")
    original_insert = DataFrameWriter.insertInto
    publish(create_df(spark, OLD_ROWS, SCHEMA), target)

    def insert_then_recreate_staging(
        writer: DataFrameWriter, staging_table: str
    ) -> None:
        original_insert(writer, staging_table)
        spark.sql(f"DROP TABLE {staging_table}")
        spark.sql(f"CREATE TABLE {staging_table} LIKE {target.name()}")

    monkeypatch.setattr(DataFrameWriter, "insertInto", insert_then_recreate_staging)
    with pytest.raises(ConcurrentLoadError):
        publish(create_df(spark, OLD_ROWS[:1], SCHEMA), target)
    assert bag(target.read()) == bag(OLD_ROWS)
    assert not target.exists(Role.BACKUP)


def test_dropping_managed_backup_preserves_target_files(spark, schema):
    target = CatalogTarget(spark, schema, "t")
    create_df(spark, [], SCHEMA).write.saveAsTable(target.name(Role.BACKUP))
    for rows in (OLD_ROWS, []):
        publish(create_df(spark, rows, SCHEMA), target)
    restore(target)
    spark.sql(f"DROP TABLE {target.name(Role.BACKUP)}")
    assert bag(target.read()) == bag(OLD_ROWS)


def test_existing_reader_sees_old_rows_after_partition_replace(spark, schema):
    target = CatalogTarget(spark, schema, "t", partition_by="mon")
    publish(create_df(spark, OLD_ROWS, SCHEMA), target)
    snapshot_df = replace(target, spark=spark.newSession()).read()
    assert bag(snapshot_df.collect()) == bag(OLD_ROWS)
    replace_values(create_df(spark, [(9, "a")], SCHEMA), target, "mon", ["a"])
    assert bag(snapshot_df.collect()) == bag(OLD_ROWS)


def test_reader_with_stale_metadata_survives_multiple_loads(spark, owners_table):
    reader = spark.newSession()
    assert bag(reader.table(owners_table.name())) == bag([(9, "a")])
    for _ in range(3):
        publish(create_df(spark, OLD_ROWS, SCHEMA), owners_table)
        assert bag(reader.table(owners_table.name())) in (
            bag([(9, "a")]),
            bag(OLD_ROWS),
        )


def test_refresh_preserves_partition_columns_and_pruning(spark, schema, tmp_path):
    columns = "id bigint, yr int, mon string"
    table = f"{schema}.t"
    old = [(1, 2023, "a"), (2, None, None)]
    new = [(3, 2023, "a"), (4, 2024, "b/c"), (5, None, "a")]
    create_df(spark, old, columns).write.partitionBy("yr", "mon").saveAsTable(table)
    target = CatalogTarget(spark, schema, "t")
    publish(create_df(spark, new, columns), target)
    assert (bag(spark.table(table)), bag(target.read(Role.BACKUP))) == (
        bag(new),
        bag(old),
    )
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 3

    for path in tmp_path.glob("**/yr=2023/**/*.parquet"):
        path.write_text("deliberately corrupted for the test")
    keys_df = create_df(spark, [(2024, "b/c"), (None, "a")], "yr int, mon string")
    assert bag(target.read_near(keys_df)) == bag(new[1:])
    target.replace(keys_df, create_df(spark, [(6, 2024, "b/c")], columns))
    assert bag(spark.table(table).filter("NOT yr <=> 2023")) == bag([(6, 2024, "b/c")])


@pytest.mark.parametrize(
    "value", ["x" * 300, "a\0b", "/" * 90], ids=["long", "nul", "escaped"]
)
def test_path_unsafe_partition_value_requires_partition_expression(
    spark, schema, value
):
    rows = [*OLD_ROWS, (4, value), (5, "__HIVE_DEFAULT_PARTITION__")]
    target = CatalogTarget(spark, schema, "t", partition_expression="mon")
    publish(create_df(spark, rows, SCHEMA), target)
    assert bag(target.distinct_values("mon")) == bag((mon,) for _, mon in rows)
    replace_values(create_df(spark, [(9, value)], SCHEMA), target, "mon", [value])
    assert bag(target.read()) == bag([*OLD_ROWS, (9, value), rows[-1]])
    with pytest.raises(ConversionError, match="`mon` cannot name a folder"):
        publish(
            create_df(spark, rows, SCHEMA),
            CatalogTarget(spark, schema, "u", partition_by="mon"),
        )


def test_empty_string_does_not_overwrite_null_partition(spark, schema):
    target = CatalogTarget(spark, schema, "t", partition_by="mon")
    rows = [(1, None), (2, "")]
    publish(create_df(spark, rows, SCHEMA), target)
    with pytest.raises(PartitionError, match="empty text"):
        replace_values(create_df(spark, rows, SCHEMA), target, "mon", [""])
    assert bag(target.read()) == bag([(1, None), (2, None)])


def test_partial_load_catalog_calls_are_independent_of_partition_count(spark, schema):
    def capture_statements(num_partitions: int) -> list[str]:
        target = CatalogTarget(spark, schema, f"t{num_partitions}", None, "mon")
        statements = []
        publish(create_df(spark, OLD_ROWS, SCHEMA), target)
        specs = " ".join(
            f"PARTITION (mon = '{i}')" for i in range(num_partitions - len(OLD_ROWS))
        )
        spark.sql(f"ALTER TABLE {target.name()} ADD {specs}")
        df = create_df(spark, [(7, "new"), (8, "a"), (9, "b")], SCHEMA)
        with watching_the_catalog(statements.append):
            for values in (["new"], ["a", "b"]):
                replace_values(df, target, "mon", values)
        return statements

    small_table_sql = capture_statements(10)
    large_table_sql = capture_statements(1_000)
    assert len(small_table_sql) == len(large_table_sql)
    assert all(
        "tmp_" in statement
        for statement in large_table_sql
        if statement.startswith("SHOW")
    )


def test_refresh_preserves_existing_table_definition_views_and_files(
    spark, schema, tmp_path
):
    table = f"{schema}.t"
    spark.sql(
        f"CREATE TABLE {table} (id bigint, mon varchar(9)) USING orc TBLPROPERTIES (a = 'b')"
    )
    spark.sql(f"INSERT INTO {table} VALUES (0, 'z')")
    spark.sql(f"CREATE VIEW {schema}.ids AS SELECT id FROM {table}")
    original_files = list(tmp_path.rglob("*.orc"))
    target = CatalogTarget(spark, schema, "t")
    publish(create_df(spark, OLD_ROWS[:1], SCHEMA), target)
    assert bag(target.read(Role.BACKUP)) == bag([(0, "z")])
    publish(create_df(spark, OLD_ROWS, SCHEMA), target)
    metadata = describe_table(spark, table)
    assert (metadata["provider"], metadata["table_properties"]) == ("orc", {"a": "b"})
    assert bag(spark.table(f"{schema}.ids")) == bag([(1,), (2,), (3,)])
    assert all(path.exists() for path in original_files)


def test_keep_types_preserves_nested_types(spark, schema):
    df = spark.sql(
        "SELECT array(named_struct('a b', 1, 'c:d', map('k', 2.5))) AS `x.y`"
    )
    target = CatalogTarget(spark, schema, "t", None)
    for _ in range(2):
        publish(df, target, KEEP_TYPES)
        assert target.read().collect() == df.collect()


def test_writing_few_partitions_avoids_shuffle(spark, schema):
    target = CatalogTarget(spark, schema, "t", None, "mon")
    df = spark.range(0, 600, 1, 6).selectExpr("id", "'a' AS mon")
    with stages(spark) as task_counts:
        for _ in range(2):
            replace_values(df, target, "mon", ["a"])
    assert task_counts == [6, 6]


@pytest.mark.parametrize(
    "partitioning", [{"partition_by": "mon"}, {"partition_expression": "mon"}]
)
def test_retained_rows_in_many_partitions_are_shuffled_once(
    spark, schema, inserted, partitioning
):
    columns = "id int, note string, mon int"
    months = [None, *range(10)]
    existing_rows = [
        (key, "old", mon) for key in (None, 1, 1, 2, 2, 3) for mon in months
    ]
    keys = [(key, mon) for key in (None, 1, 1, 4) for mon in months]
    new_rows = [(key, "new", mon) for key in (1, 4) for mon in months]
    target = CatalogTarget(spark, schema, "t", None, **partitioning)
    publish(create_df(spark, existing_rows, columns), target)
    target.replace(
        create_df(spark, keys, "id int, MON int").coalesce(2),
        create_df(spark, new_rows, columns),
    )
    assert bag(target.read()) == bag(
        [row for row in existing_rows if row[0] in (2, 3)] + new_rows
    )
    # Expect one shuffle for the existing rows and one for the new rows.
    assert count_shuffles(inserted[-1], "note") == 2
    assert "Join" not in explain_plan(inserted[-1])


def test_replacing_hot_key_uses_splittable_join(spark, schema, monkeypatch, inserted):
    monkeypatch.setattr("table_publish.operators.skew._HOT_ROWS", 100)
    target = CatalogTarget(spark, schema, "t", None, partition_expression="id div 2")
    publish(spark.range(500).selectExpr("least(id, 20) AS id"), target)
    keys_df = spark.range(0, 21, 2)
    target.replace(keys_df, keys_df)
    assert bag(target.read()) == bag(spark.range(21))
    assert "Window" not in explain_plan(inserted[-1])


def test_backup_with_mismatched_schema_is_replaced_but_not_restored(spark, schema):
    spark.sql(f"CREATE TABLE {schema}.backup_t USING parquet AS SELECT 1.5 AS other")
    target = CatalogTarget(spark, schema, "t")
    assert publish(create_df(spark, OLD_ROWS, SCHEMA), target).outcome == "created"
    with pytest.raises(UnsupportedTargetError):
        restore(target)
    publish(create_df(spark, [], SCHEMA), target)
    assert bag(target.read(Role.BACKUP)) == bag(OLD_ROWS)


def test_target_dropped_mid_refresh_is_recovered_from_backup(spark, schema):
    target = CatalogTarget(spark, schema, "t")
    publish(create_df(spark, OLD_ROWS, SCHEMA), target)
    publish(create_df(spark, [], SCHEMA), target, keep_staging=True)
    spark.sql(f"DROP TABLE {target.name()}")
    assert (
        publish(create_df(spark, OLD_ROWS[:1], SCHEMA), target).outcome == "refreshed"
    )
    assert bag(target.read(Role.BACKUP)) == bag(OLD_ROWS)


def test_rejects_view_as_target(spark, schema):
    target = CatalogTarget(spark, schema, "t")
    spark.sql(f"CREATE VIEW {target.name()} AS SELECT 1L AS id, 'a' AS mon")
    with pytest.raises(UnsupportedTargetError):
        publish(create_df(spark, OLD_ROWS, SCHEMA), target)
    assert bag(target.read()) == bag(OLD_ROWS[:1])


def test_publish_preserves_files_of_similarly_named_target(spark, schema):
    other_target = CatalogTarget(spark, schema, "T__x")
    publish(create_df(spark, OLD_ROWS, SCHEMA), other_target)
    publish(create_df(spark, [], SCHEMA), CatalogTarget(spark, schema, "t"))
    assert bag(other_target.read()) == bag(OLD_ROWS)


def test_replace_rewrites_only_affected_partition_and_reclaims_old_files(
    spark, schema, tmp_path
):
    target = CatalogTarget(spark, schema, "t", max_writers=1, partition_by="mon")
    publish(create_df(spark, OLD_ROWS, SCHEMA), target)
    files_by_load = [table_files(target)]
    for new_id in (7, 8, 9):
        replace_values(create_df(spark, [(new_id, "c")], SCHEMA), target, "mon", ["c"])
        files_by_load.append(table_files(target))
    assert len(set.intersection(*files_by_load)) == 2
    target.remove_retired(grace_seconds=0)
    assert files_on_disk(tmp_path) == files_by_load[-1]


NEW_ROWS = [(8, "a"), (9, "d")]

CHANGES = {
    "refresh": (None, publish, NEW_ROWS),
    "partitioned refresh": ("mon", publish, NEW_ROWS),
    "three months": (
        "mon",
        lambda df, target: replace_values(df, target, "mon", ["a", "b", "d"]),
        [*NEW_ROWS, (3, "c")],
    ),
    "migration": (
        None,
        lambda df, target: migrate(df.selectExpr("*", "id AS more"), target),
        [(8, "a", 8), (9, "d", 9)],
    ),
}


@pytest.mark.parametrize("name", CHANGES)
def test_load_is_atomic_on_crash_at_any_ddl_statement(spark, schema, name):
    partition_by, run_load, expected = CHANGES[name]
    source_df = create_df(spark, NEW_ROWS, SCHEMA)
    for max_changes in count():
        target = CatalogTarget(spark, schema, f"t{max_changes}", None, partition_by)
        publish(create_df(spark, OLD_ROWS, SCHEMA), target)
        try:
            with watching_the_catalog(crash_after(max_changes)):
                run_load(source_df, target)
            break
        except SimulatedCrash:
            assert bag(spark.newSession().table(target.name())) in (
                bag(OLD_ROWS),
                bag(expected),
            )
            run_load(source_df, target)
            assert bag(target.read()) == bag(expected)
    assert max_changes > 3
    assert bag(target.read()) == bag(expected)
    assert spark.sql(f"SHOW TABLES IN {schema} LIKE 'tmp_*'").isEmpty()


def test_balances_skewed_source_across_writers(spark, schema):
    df = (
        spark.range(9_000)
        .selectExpr("id", "if(id < 6000, 0, id) AS k")
        .repartition(20, "k")
    )
    target = CatalogTarget(spark, schema, "t")
    publish(df, target)
    rows_per_file = Counter(
        spark.table(target.name()).select("_metadata.file_name").collect()
    )
    assert len(rows_per_file) == 5
    assert all(abs(row_count - 1_800) <= 20 for row_count in rows_per_file.values())


def test_large_load_is_written_in_balanced_waves_of_bounded_tasks(
    spark, schema, monkeypatch
):
    monkeypatch.setattr(
        "table_publish.targets.writers._ROWS_PER_FILE", 500, raising=False
    )
    monkeypatch.setattr(
        "table_publish.targets.writers._BYTES_PER_TASK", 10_000, raising=False
    )
    skewed_df = spark.range(0, 20_000, 1, 1).union(spark.range(20_000, 20_030, 1, 3))
    df = skewed_df.selectExpr("xxhash64(id) AS id")
    target = CatalogTarget(spark, schema, "t")
    with stages(spark) as task_counts:
        publish(df, target)
    rows_per_file = Counter(
        spark.table(target.name()).select("_metadata.file_name").collect()
    )
    assert max(rows_per_file.values()) <= 1_500
    assert task_counts == [4] + [5] * (len(rows_per_file) // 5)
    assert bag(count_rows_by_writer(target)) == bag(
        (writer_no, 4_006) for writer_no in range(1, 6)
    )
    assert bag(target.read()) == bag(df)
    assert not list_subfolders(spark, f"{shared_folder(spark)}/scratch")


def test_max_writers_accepts_none_and_rejects_zero(spark):
    df = spark.range(0, 100, 1, 20)
    assert list(split_into_waves(df, None, balance=True)) == [df]
    with pytest.raises(ConfigurationError):
        next(split_into_waves(df, 0, balance=True))
