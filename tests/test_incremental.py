"""Tests for incremental loads across all target types."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from table_publish import (
    append_new_rows,
    backfill_partitions,
    publish,
    replace_latest_partition,
    replace_values,
    resync_partitions,
)
from table_publish.operators.compare import reconcile
from tests.support import bag, create_df

SCHEMA = "mon string, id bigint"
EXISTING_ROWS = [("a", 1), ("b", 2), ("b", 2), ("b ", 3), ("", 4), (None, 5)]


def create_source_table(
    spark, schema: str, rows: list[tuple], columns_ddl: str, partition_col: str
) -> str:
    create_df(spark, rows, columns_ddl).write.partitionBy(partition_col).saveAsTable(
        f"{schema}.source"
    )
    return f"{schema}.source"


def test_replace_values_changes_only_exactly_matching_partitions(spark, make_target):
    target, expected = make_target(partition_by="mon"), EXISTING_ROWS
    publish(create_df(spark, EXISTING_ROWS, SCHEMA), target)
    source_rows = [("b", 6), ("c'/%41", 7), ("", 8), ("ignored", 9)]
    for values in (["b"], ["c'/%41"], ["a"], [""], ["b", "b ", "new"], [], [None]):
        replace_values(create_df(spark, source_rows, SCHEMA), target, "mon", values)
        expected = [row for row in expected if row[0] not in values]
        expected += [row for row in source_rows if row[0] in values]
        assert bag(target.read()) == bag(expected)


def test_latest_partition_is_ordered_by_source_column_type(spark, schema, make_target):
    table = create_source_table(
        spark, schema, [(9, 1), (12, 2), (None, 3)], "mon int, id int", "mon"
    )
    target = make_target(partition_by="mon")
    publish(create_df(spark, [("9", 0), ("12", 0)], SCHEMA), target)
    for _ in range(2):
        assert replace_latest_partition(spark, table, target) == "12"
        assert bag(target.read()) == bag([("9", 0), ("12", 2)])


def test_replace_latest_partition_is_noop_with_only_null_partition(
    spark, schema, make_target
):
    table = create_source_table(spark, schema, [(None, 1)], SCHEMA, "mon")
    target = make_target()
    assert replace_latest_partition(spark, table, target) is None
    assert not target.exists()


def test_backfill_reads_and_loads_only_missing_partitions(
    spark, schema, make_target, tmp_path
):
    source_rows = [(date(2024, 1, day), day) for day in (1, 2, 3)] + [(None, 4)]
    table = create_source_table(spark, schema, source_rows, "mon date, id int", "mon")
    for path in tmp_path.glob("**/mon=2024-01-02/*.parquet"):
        path.write_text("deliberately corrupted for the test")
    target = make_target(partition_by="mon")
    publish(create_df(spark, [("2024-01-02", 0)], SCHEMA), target)
    assert backfill_partitions(spark, table, target) == ["2024-01-01", "2024-01-03"]
    assert backfill_partitions(spark, table, target) == []
    assert bag(target.read()) == bag(
        [("2024-01-01", 1), ("2024-01-02", 0), ("2024-01-03", 3)]
    )


def test_resync_replaces_only_changed_partitions(spark, schema, make_target):
    source_rows = [("a", 1), ("b", 2), ("b ", None), ("c", 6), (None, 7)]
    table = create_source_table(spark, schema, source_rows, SCHEMA, "mon")
    target = make_target(partition_by="mon")
    publish(create_df(spark, [*EXISTING_ROWS, ("dropped", 8)], SCHEMA), target)
    assert resync_partitions(spark, table, target, keep_dropped=True) == [
        "b",
        "b ",
        "c",
        None,
    ]
    assert bag(target.read()) == bag([*source_rows, ("", 4), ("dropped", 8)])
    assert resync_partitions(spark, table, target) == ["", "dropped"]
    assert resync_partitions(spark, table, target) == []
    verdicts_df = reconcile(spark.table(table), target.read(), ["mon"]).select(
        "verdict"
    )
    assert bag(verdicts_df) == bag([("equal",)] * 5)


def test_append_loads_rows_exactly_once_after_interruption(
    spark, make_target, monkeypatch
):
    target = make_target(partition_by="load_no")
    progress_target = make_target("progress")
    source_rows = [(n, datetime(2024, 1, 1, 0, 0, 0, n)) for n in (1, 1, 2, 3)]

    def run_append(row_count: int) -> int:
        source_df = create_df(
            spark, source_rows[:row_count], "id int, at timestamp_ntz"
        )
        return append_new_rows(source_df, target, progress_target, "at")

    def raise_interrupted(self) -> None:
        raise InterruptedError

    assert [run_append(0), run_append(2)] == [1, 2]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(type(progress_target), "publish_staging", raise_interrupted)
        run_append(3)
    assert [run_append(4), run_append(4), run_append(0), run_append(4)] == [3, 4, 5, 6]
    assert bag(target.read().select("id", "load_no")) == bag(
        [(1, 2), (1, 2), (2, 3), (3, 3)]
    )
