"""Streaming exports of tables whose rows arrive as batches of files.

After each batch lands, the stream resumes from its checkpoint, processes all available data and
stops, as it would under a scheduler.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from table_publish.jobs.increments import build_ledger_merge
from table_publish.jobs.workspace import MONTH_STARTS, Workspace, between
from table_publish.operators.merge import key_ranges
from table_publish.streaming.batches import LOAD_ID, read_file_stream, run_available_now
from table_publish.streaming.exports import (
    append_stream,
    latest_partition_stream,
    merge_stream,
)
from table_publish.streaming.triggers import trigger_stream


def stream_append_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append postings as they arrive, with exactly-once semantics across restarts."""
    workspace = Workspace(spark, data_dir)
    target = workspace.target("postings", partition_by=LOAD_ID)
    _stream_in_batches(
        workspace,
        "postings",
        _build_monthly_filters("loaded_at"),
        lambda stream, checkpoint_dir: append_stream(stream, target, checkpoint_dir),
    )
    return target.read().drop(LOAD_ID)


def stream_latest_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream accounts into a target that retains only the latest month.

    The first batch contains historical data. The second, the last quarter's active accounts,
    overwrites it. The third, that quarter's remaining accounts, appends to the latest month.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.target("accounts", partition_by=LOAD_ID)
    is_recent = F.expr("(mon >= '2024-10') IS TRUE")
    is_active = F.expr("active_flag <=> 1")
    _stream_in_batches(
        workspace,
        "account_months",
        [~is_recent, is_recent & is_active, is_recent & ~is_active],
        lambda stream, checkpoint_dir: latest_partition_stream(
            stream, target, checkpoint_dir, "mon"
        ),
    )
    return target.read().drop(LOAD_ID)


def stream_upsert_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed postings into active operations, handling duplicates, revisions and voids."""
    workspace = Workspace(spark, data_dir)
    merge = build_ledger_merge(workspace)
    _stream_in_batches(
        workspace,
        "postings",
        _build_monthly_filters("loaded_at"),
        lambda stream, checkpoint_dir: merge_stream(stream, merge, checkpoint_dir),
    )
    return merge.target.read()


def stream_export_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request an export whenever a table's new partition spec sorts after all its previous ones."""
    workspace = Workspace(spark, data_dir)
    requests_target = workspace.target("export_requests", partition_by=LOAD_ID)
    partition_expr = key_ranges(
        workspace.read("source_partitions").select("table_id").distinct(), "table_id"
    )
    state_target = workspace.target(
        "greatest_partitions", partition_expression=partition_expr
    )
    _stream_in_batches(
        workspace,
        "source_partitions",
        _build_monthly_filters("created_at"),
        lambda stream, checkpoint_dir: trigger_stream(
            stream, requests_target, state_target, checkpoint_dir
        ),
    )
    return requests_target.read().drop(LOAD_ID)


def _build_monthly_filters(timestamp_col: str) -> list[Column]:
    return [
        between(timestamp_col, start, end)
        for start, end in pairwise([None, *MONTH_STARTS, None])
    ]


def _stream_in_batches(
    workspace: Workspace,
    name: str,
    batch_filters: Sequence[Column],
    build_writer: Callable[[DataFrame, str], DataStreamWriter],
) -> None:
    """Write an input table to the landing directory in batches, running the stream after each.

    Each row must match exactly one of `batch_filters`.
    """
    source_df = workspace.read(name)
    landing_dir = f"{workspace.folder}/landing"
    for batch_filter in batch_filters:
        source_df.filter(batch_filter).write.mode("append").parquet(landing_dir)
        stream = read_file_stream(workspace.spark, landing_dir, source_df.schema)
        run_available_now(build_writer(stream, f"{workspace.folder}/progress"))
