"""Jobs that refresh an existing target via a staging table and back up the previous rows."""

from __future__ import annotations

import threading
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from table_publish.concurrency import run_concurrently
from table_publish.errors import AuditFailedError
from table_publish.jobs.read_back import (
    count_accounts_by_month,
    read_target_tables,
    prepend_literal_columns,
    union_all,
)
from table_publish.jobs.workspace import (
    MONTH_STARTS,
    Workspace,
    between,
    filter_latest_month,
)
from table_publish.operators.compare import fingerprint, row_diff
from table_publish.operators.export import Export
from table_publish.operators.profile import audit_filled_values
from table_publish.operators.publish import Match, publish, restore
from table_publish.storage import checkpoint
from table_publish.targets.base import Role
from table_publish.targets.catalog import CatalogTarget
from table_publish.targets.writers import get_max_writers


def export_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the served accounts from the warehouse and return the target and its backup."""
    workspace = Workspace(spark, data_dir, get_max_writers(spark))
    target = workspace.served_accounts()
    Export(workspace.table("account_months"), target).run(spark)
    return read_target_tables(target)


def export_latest_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the served accounts with only the latest warehouse partition (the monthly job).

    Columns are matched by name, since a partitioned table lists its partition column last.
    Returns the target and its backup. Older months remain only in the backup.
    """
    workspace = Workspace(spark, data_dir, get_max_writers(spark))
    source = workspace.partitioned_table("account_months", "mon")
    target = workspace.served_accounts()
    Export(source, target, latest="value", match=Match.NAME).run(spark)
    return read_target_tables(target)


def refresh_partitioned_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a user-created table partitioned by month, preserving its schema and partitioning.

    Returns the target and its backup. `target_columns` lists the columns visible to readers after
    the refresh.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.owners_accounts()
    Export(workspace.partitioned_table("account_months", "mon"), target).run(spark)
    target_columns = F.lit("|".join(spark.table(target.name()).columns)).alias(
        "target_columns"
    )
    return read_target_tables(target).select(
        "table_role", *workspace.read("served_accounts").columns, target_columns
    )


def backup_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export three month-end snapshots of postings, counting target and backup rows after each."""
    workspace = Workspace(spark, data_dir)
    postings = workspace.read("postings")
    target = workspace.target("postings")
    counts_per_export = []
    for export_no, cutoff in enumerate([*MONTH_STARTS, None], 1):
        publish(postings.filter(between("loaded_at", None, cutoff)), target)
        counts = read_target_tables(target).groupBy("table_role", "op_date").count()
        counts_per_export.append(
            prepend_literal_columns(checkpoint(counts), export_no=export_no)
        )
    return union_all(counts_per_export).withColumnRenamed("count", "row_count")


def restore_from_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back a latest-month refresh and return row counts from before and after the restore."""
    workspace = Workspace(spark, data_dir)
    target = workspace.served_accounts()
    publish(filter_latest_month(workspace.read("account_months")), target)
    refreshed_counts = prepend_literal_columns(
        checkpoint(count_accounts_by_month(target)), stage="refreshed"
    )
    restore(target)
    return refreshed_counts.union(
        prepend_literal_columns(count_accounts_by_month(target), stage="restored")
    )


def refresh_from_itself(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the target by refreshing it from its own distinct rows."""
    target = Workspace(spark, data_dir).served_accounts()
    publish(target.read().distinct(), target)
    return target.read()


def refresh_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the served accounts and return the added and removed rows."""
    workspace = Workspace(spark, data_dir)
    target = workspace.served_accounts()
    publish(workspace.read("account_months"), target)
    return row_diff(target.read(Role.BACKUP), target.read())


def refresh_with_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt an audited refresh from the full table and another from its latest month.

    A refresh is published only if no column's non-null count drops by more than 10%. Returns the
    audit findings per attempt and column, with the publish status and the target's final row count.
    """
    workspace = Workspace(spark, data_dir)
    accounts = workspace.read("account_months")

    def attempt_refresh(source_mode: str) -> DataFrame:
        target = workspace.served_accounts(f"accounts_{source_mode}")
        source_df = (
            accounts if source_mode == "whole_table" else filter_latest_month(accounts)
        )
        try:
            findings, published = (
                publish(source_df, target, audit=audit_filled_values).findings,
                True,
            )
        except AuditFailedError as exc:
            findings, published = exc.findings, False
        final_row_count = target.read().selectExpr("count(*)").scalar()
        report_df = prepend_literal_columns(findings, attempt=source_mode).selectExpr(
            "*", f"{published} AS published"
        )
        return report_df.withColumn("final_rows", final_row_count)

    return union_all(
        run_concurrently(spark, attempt_refresh, ["whole_table", "latest_partition"])
    )


def refresh_under_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an unpartitioned and a partitioned target twice while other sessions checksum them.

    The first refresh loads the latest month and the second loads all months. Each target has two
    concurrent readers: one calls `refreshTable` before every read (`refreshes` is true) and the
    other does not. Returns each reader's initial row count, its row count after a final
    `refreshTable`, and `torn_reads`: the number of reads that matched none of the three complete
    table versions. A failed read fails the job.
    """
    workspace = Workspace(spark, data_dir)
    accounts = workspace.read("account_months")
    targets = {
        "plain": workspace.served_accounts(),
        "partitioned": workspace.owners_accounts("by_month"),
    }

    def check_read_consistency(layout: str) -> DataFrame:
        versions = [filter_latest_month(accounts), accounts]
        return prepend_literal_columns(
            _run_refreshes_with_readers(targets[layout], versions), layout=layout
        )

    return union_all(run_concurrently(spark, check_read_consistency, targets))


def _run_refreshes_with_readers(
    target: CatalogTarget, versions: list[DataFrame]
) -> DataFrame:
    spark = target.spark
    start_barrier = threading.Barrier(3)
    writer_done = threading.Event()

    def run_writer() -> list[Row]:
        start_barrier.wait()
        try:
            valid_fingerprints = [fingerprint(target.read()).first()]
            for df in versions:
                publish(df, target, match=Match.NAME)
                valid_fingerprints.append(fingerprint(target.read()).first())
            return valid_fingerprints
        finally:
            writer_done.set()

    def run_reader(refresh_each_read: bool) -> list[Row]:
        reader_target = replace(target, spark=spark.newSession())

        def read_fingerprint(refresh_cache: bool) -> Row:
            if refresh_cache:
                reader_target.spark.catalog.refreshTable(reader_target.name())
            return fingerprint(reader_target.read()).first()

        try:
            fingerprints = [read_fingerprint(refresh_each_read)]
        finally:
            start_barrier.wait()
        while not writer_done.is_set():
            fingerprints.append(read_fingerprint(refresh_each_read))
        return [
            *fingerprints,
            read_fingerprint(refresh_each_read),
            read_fingerprint(True),
        ]

    tasks = [run_writer, partial(run_reader, True), partial(run_reader, False)]
    valid_fingerprints, *reader_results = run_concurrently(
        spark, lambda task: task(), tasks, at_a_time=len(tasks)
    )
    values_sql = ", ".join(
        f"({refresh_each_read}, {fingerprints[0].row_count}L, {fingerprints[-1].row_count}L,"
        f" {sum(observed not in valid_fingerprints for observed in fingerprints)}L)"
        for refresh_each_read, fingerprints in zip([True, False], reader_results)
    )
    return spark.sql(f"VALUES {values_sql}").toDF(
        "refreshes", "first_rows", "last_rows", "torn_reads"
    )
