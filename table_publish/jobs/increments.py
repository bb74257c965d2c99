"""Incremental load jobs: partition overwrites, appends of new rows, and upserts by key."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from table_publish.jobs.read_back import prepend_literal_columns, union_all
from table_publish.jobs.workspace import MONTH_STARTS, Workspace, between
from table_publish.operators import incremental
from table_publish.operators.merge import RevisionMerge, key_ranges, upsert
from table_publish.operators.type_mapping import map_types


def replace_latest_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the latest month partition of the served accounts, leaving the others unchanged."""
    workspace = Workspace(spark, data_dir)
    source = workspace.partitioned_table("account_months", "mon")
    target = workspace.served_accounts_by_month()
    incremental.replace_latest_partition(spark, source, target)
    return target.read()


def backfill_missing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the month partitions that are missing from the served accounts."""
    workspace = Workspace(spark, data_dir)
    source = workspace.partitioned_table("account_months", "mon")
    target = workspace.served_accounts_by_month()
    incremental.backfill_partitions(spark, source, target)
    return target.read()


def resync_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the served accounts with the warehouse, rewriting only the months that differ."""
    workspace = Workspace(spark, data_dir)
    source = workspace.partitioned_table("account_months", "mon")
    target = workspace.served_accounts_by_month()
    incremental.resync_partitions(spark, source, target)
    return target.read()


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new postings in three monthly runs and a rerun, then count rows per load and day."""
    workspace = Workspace(spark, data_dir)
    postings = workspace.read("postings")
    target = workspace.target("postings", partition_by=incremental.LOAD_NO)
    progress_target = workspace.target("postings_progress")
    for cutoff in [*MONTH_STARTS, None, None]:
        snapshot_df = postings.filter(between("loaded_at", None, cutoff))
        incremental.append_new_rows(snapshot_df, target, progress_target, "loaded_at")
    return (
        target.read()
        .groupBy(incremental.LOAD_NO, "op_date")
        .agg(
            F.count("*").alias("row_count"), F.max("loaded_at").alias("last_loaded_at")
        )
    )


def upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the account months into the served accounts and return each row with its origin."""
    workspace = Workspace(spark, data_dir)
    target = workspace.served_accounts()
    merge_keys = ["acc_id", "mon"]
    rejects_target = workspace.target("accounts_rejected")
    upsert(
        workspace.read("account_months"),
        target,
        rejects_target,
        merge_keys,
        origin_as="origin",
    )
    return target.read()


def build_ledger_merge(workspace: Workspace) -> RevisionMerge:
    """Build the merge that maintains the active operations table from posting revisions.

    The table is range-partitioned by operation ID, with the range width derived from the first
    month of data.
    """
    first_month_df = workspace.read("postings").filter(
        between("loaded_at", None, MONTH_STARTS[0])
    )
    partition_expr = key_ranges(first_month_df, "op_id")
    return RevisionMerge(
        target=workspace.target("operations", partition_expression=partition_expr),
        voided=workspace.target(
            "operations_voided", partition_expression=partition_expr
        ),
        key="op_id",
        revision="revision",
        arrived_at="loaded_at",
        is_void="is_void",
    )


def merge_posting_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge postings in three monthly batches and return a change log per batch and operation."""
    workspace = Workspace(spark, data_dir)
    postings = workspace.read("postings")
    merge = build_ledger_merge(workspace)
    change_logs = []
    for batch_no, (start, end) in enumerate(pairwise([None, *MONTH_STARTS, None]), 1):
        changes = merge.apply(postings.filter(between("loaded_at", start, end)))
        change_logs.append(
            prepend_literal_columns(map_types(changes), batch_no=batch_no)
        )
    return union_all(change_logs)
