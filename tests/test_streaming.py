"""Tests for streaming exports, including idempotency when batches are replayed after a restart."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from table_publish import CatalogTarget, RevisionMerge
from table_publish.streaming.batches import (
    LOAD_ID,
    append_once,
    compact_loads,
    read_file_stream,
    run_available_now,
)
from table_publish.streaming.exports import (
    append_stream,
    latest_partition_stream,
    merge_stream,
)
from table_publish.streaming.triggers import trigger_stream
from tests.support import bag, create_df


class ReplayingFeed:
    """Test file source that exports each batch, fails before the commit, then replays it."""

    def __init__(
        self, spark: SparkSession, folder: Path, columns: str, export: Callable
    ):
        self.spark = spark
        self.folder = folder
        self.columns = columns
        self.export = export

    def deliver(self, rows: list[tuple]) -> None:
        landing = str(self.folder / "landing")
        create_df(self.spark, rows, self.columns).write.mode("append").parquet(landing)
        stream = read_file_stream(self.spark, landing, StructType.fromDDL(self.columns))
        original_foreach_batch = DataStreamWriter.foreachBatch

        def failing_foreach_batch(writer, write_batch):
            def write_then_fail(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                raise RuntimeError("stopped before the commit")

            return original_foreach_batch(writer, write_then_fail)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            with pytest.raises(
                StreamingQueryException, match="stopped before the commit"
            ):
                run_available_now(self.export(stream, str(self.folder / "progress")))
        run_available_now(self.export(stream, str(self.folder / "progress")))


def test_append_stream_writes_exactly_once_across_streams(spark, make_target, tmp_path):
    target = make_target(partition_by=LOAD_ID)

    def make_feed(name: str) -> ReplayingFeed:
        return ReplayingFeed(
            spark,
            tmp_path / name,
            "id int",
            lambda df, ckpt: append_stream(df, target, ckpt),
        )

    make_feed("first").deliver([(1,), (1,)])
    make_feed("first").deliver([(1,), (None,)])
    make_feed("second").deliver([(2,)])
    assert bag(target.read().drop(LOAD_ID)) == bag([(1,), (1,), (1,), (None,), (2,)])


def test_compaction_merges_all_loads_except_latest_per_stream(spark, make_target):
    target = make_target(partition_by=LOAD_ID)
    load_ids = ["a-1-2", "a-1-9", "b-0", "a-1-10"]
    for row_id, load_id in enumerate(load_ids):
        append_once(create_df(spark, [(row_id,)], "id int"), target, load_id)
    compact_loads(target)
    actual = dict(target.read().collect())
    assert (
        actual[0] == actual[1] not in load_ids
        and [actual[2], actual[3]] == load_ids[2:]
    )
    assert target.read().count() == 4


def test_latest_partition_stream_tracks_partition_across_batches(
    spark, schema, tmp_path
):
    target = CatalogTarget(spark, schema, "t", None, LOAD_ID)
    landing = str(tmp_path / "landing")
    for row in [(1, 9), (2, 12), (3, 9), (4, 12)]:
        create_df(spark, [row], "id int, mon int").write.mode("append").parquet(landing)
    stream = read_file_stream(
        spark, landing, StructType.fromDDL("id int, mon int"), max_bytes=1
    )
    run_available_now(
        latest_partition_stream(stream, target, str(tmp_path / "progress"), "mon")
    )
    assert bag(spark.newSession().table(target.name()).drop(LOAD_ID)) == bag(
        [(2, 12), (4, 12)]
    )


def test_latest_partition_stream_retains_only_latest_month(
    spark, make_target, tmp_path
):
    target = make_target(partition_by=LOAD_ID)

    def export(stream, checkpoint_dir):
        return latest_partition_stream(
            stream, target, checkpoint_dir, "mon", "mon: text"
        )

    feed = ReplayingFeed(spark, tmp_path, "id int, mon int", export)
    for batch, expected in [
        ([(0, None)], []),
        ([(1, 9), (2, 8)], [(1, "9")]),
        ([(3, 9), (3, 9)], [(1, "9"), (3, "9"), (3, "9")]),
        ([(4, 9), (5, 12)], [(5, "12")]),
        ([(6, 9)], [(5, "12")]),
    ]:
        feed.deliver(batch)
        assert bag(target.read().drop(LOAD_ID)) == bag(expected)


def test_stale_revision_does_not_overwrite_or_restore_rows(spark, schema, tmp_path):
    tables = (CatalogTarget(spark, schema, name, None) for name in ("t", "voided"))
    merge = RevisionMerge(*tables, "id", "revision", "at", "void")
    columns = "id int, revision int, at int, void boolean"
    feed = ReplayingFeed(
        spark, tmp_path, columns, lambda df, ckpt: merge_stream(df, merge, ckpt)
    )
    feed.deliver([(1, 2, 0, True), (2, 2, 0, None)])
    feed.deliver([(1, 1, 1, False), (2, 1, 1, True), (3, 1, 1, False)])
    assert bag(merge.target.read().select("id", "revision")) == bag([(2, 2), (3, 1)])


def test_trigger_stream_requests_each_new_latest_partition_once(
    spark, schema, tmp_path
):
    requests = CatalogTarget(spark, schema, "requests", None, LOAD_ID)
    state = CatalogTarget(spark, schema, "greatest", None)
    columns = (
        "partition_id bigint, table_id bigint, spec string, created_at timestamp_ntz"
    )
    feed = ReplayingFeed(
        spark,
        tmp_path,
        columns,
        lambda df, ckpt: trigger_stream(df, requests, state, ckpt),
    )
    for batch in [
        [
            (2, 7, "d=3"),
            (1, 7, "d=2"),
            (3, 7, "d=1"),
            (4, 8, "d=__HIVE_DEFAULT_PARTITION__"),
        ],
        [(5, 7, "d=0")],
        [(6, 7, "d=25"), (7, 7, "d=4"), (8, 8, "d=1")],
    ]:
        feed.deliver([(*row, datetime(2024, 1, 1)) for row in batch])
    actual_df = requests.read().select("partition_id", "previous_spec")
    assert bag(actual_df) == bag([(1, None), (2, "d=2"), (7, "d=3"), (8, None)])
