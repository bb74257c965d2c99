"""Audit jobs: pre-export source profiling and source-to-target reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from table_publish.jobs.read_back import prepend_literal_columns, union_all
from table_publish.jobs.workspace import Workspace, read_table
from table_publish.operators import compare, profile
from table_publish.operators.merge import find_key_violations
from table_publish.operators.type_mapping import map_types
from table_publish.plans.partitions import count_missed_by_nightly_export
from table_publish.sources.catalog import partition_sizes
from table_publish.targets.base import DEFAULT_WRITERS


def source_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of `postings` to help choose target types, keys and a split column."""
    return profile.profile_columns(read_table(spark, data_dir, "postings"))


def split_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute id bounds that split `postings` into roughly equal ranges, one per connection."""
    postings_df = read_table(spark, data_dir, "postings")
    return profile.compute_split_bounds(
        postings_df, ["op_id", "acc_id"], DEFAULT_WRITERS
    )


def suggest_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find string columns in `account_months` that can safely be cast to numbers or dates."""
    return profile.suggest_types(read_table(spark, data_dir, "account_months"))


def decimal_precision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the mart's decimal columns that lose precision under the default mapping to double."""
    return union_all(
        prepend_literal_columns(
            profile.profile_decimal_precision(read_table(spark, data_dir, name)),
            table_name=name,
        )
        for name in ("company_features", "postings")
    )


def target_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in `account_months` that would violate a primary key on account and month."""
    return find_key_violations(
        read_table(spark, data_dir, "account_months"), ["acc_id", "mon"]
    )


def late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving postings per day that a nightly latest-partition export misses."""
    postings_df = read_table(spark, data_dir, "postings")
    return count_missed_by_nightly_export(postings_df, "op_date", "loaded_at", "amount")


def partition_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the currency/channel partitions of `postings` with decoded values and row counts."""
    table = Workspace(spark, data_dir).partitioned_table(
        "postings", "currency", "channel"
    )
    return partition_sizes(spark, table).select("values.*", "spec", "row_count")


def reconcile_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile `served_accounts` against the warehouse source by month."""
    source_df = map_types(read_table(spark, data_dir, "account_months"))
    return compare.reconcile(
        source_df, read_table(spark, data_dir, "served_accounts"), ["mon"]
    )


def refresh_cell_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the cell-level changes that a refresh would make to `served_accounts`."""
    served_df = read_table(spark, data_dir, "served_accounts")
    source_df = map_types(read_table(spark, data_dir, "account_months"))
    return compare.cell_changes(served_df, source_df, ["acc_id", "mon"])
