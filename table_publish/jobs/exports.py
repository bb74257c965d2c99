"""Initial load jobs for full tables, single partitions, query results and batches of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from table_publish.arguments import run_from_arguments
from table_publish.concurrency import run_concurrently
from table_publish.jobs.read_back import (
    build_export_report,
    prepend_literal_columns,
    union_all,
)
from table_publish.jobs.workspace import Workspace
from table_publish.operators.cleaning import remove_nul
from table_publish.operators.export import Export, run_exports
from table_publish.operators.publish import publish
from table_publish.operators.sampling import sample_by_key
from table_publish.operators.skew import lookup
from table_publish.operators.type_mapping import map_types
from table_publish.sources.folder import read_latest_folder
from table_publish.targets.writers import get_max_writers


def export_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `postings` into a new target using the default type mapping."""
    workspace = Workspace(spark, data_dir, get_max_writers(spark))
    target = workspace.target("postings")
    Export(workspace.table("postings"), target).run(spark)
    return target.read()


def export_latest_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest daily partition of `postings` without scanning other partitions."""
    workspace = Workspace(spark, data_dir, get_max_writers(spark))
    target = workspace.target("postings")
    Export(
        workspace.partitioned_table("postings", "op_date"), target, latest="value"
    ).run(spark)
    return target.read()


def export_latest_partition_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest year/month partition of `company_features`, ordered numerically."""
    workspace = Workspace(spark, data_dir)
    source = workspace.partitioned_table("company_features", "yr", "mon")
    target = workspace.target("company_features")
    Export(source, target, latest="value").run(spark)
    return target.read()


def export_from_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the last `company_features` partition by name, using scheduler-style arguments."""
    workspace = Workspace(spark, data_dir)
    workspace.partitioned_table("company_features", "yr", "mon")
    run_from_arguments(
        spark,
        [
            f"hive_schema={workspace.warehouse}",
            "hive_table=company_features",
            f"catalog_schema={workspace.serving}",
            "catalog_table=company_features",
            "Max_Partition= TRUE",
            "postgres_types=Empty",
            "debug=no",
        ],
    )
    return workspace.target("company_features").read()


def export_named_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-export one partition of `postings`, identified by its catalog partition spec."""
    workspace = Workspace(spark, data_dir)
    source = workspace.partitioned_table("postings", "currency", "channel")
    target = workspace.target("postings")
    Export(source, target, partition="currency=KRV/channel=web%2Fapi").run(spark)
    return target.read().select(workspace.read("postings").columns)


def export_latest_folder_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest `company_profiles` snapshot from a folder not registered in a catalog."""
    workspace = Workspace(spark, data_dir)
    folder = workspace.partitioned_folder("company_profiles", "snapshot_at")
    target = workspace.target("company_profiles")
    publish(read_latest_folder(spark, folder, "snapshot_at string"), target)
    return target.read().select(
        *("company_id", "inn", "legal_name", "registered_on"),
        *("is_resident", "size_class", "snapshot_at"),
    )


def export_without_nul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export `postings` with NUL characters stripped, recording the number removed per row."""
    workspace = Workspace(spark, data_dir)
    target = workspace.target("postings")
    publish(
        remove_nul(map_types(workspace.read("postings")), count_as="removed_chars"),
        target,
    )
    return target.read().select(
        "op_id", "revision", "inn", "currency", "channel", "purpose", "removed_chars"
    )


def monthly_turnover(postings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate turnover by company, month and currency, and add the latest snapshot's size class.

    Uses the latest revision of each operation and excludes voided operations. The size class is
    joined after aggregation because postings can be skewed by company.
    """
    details = F.struct("inn", "op_date", "currency", "amount", "is_void")
    turnover_df = (
        postings.groupBy("op_id")
        .agg(F.max_by(details, F.struct("revision", "loaded_at")).alias("winner"))
        .select("winner.*")
        .filter("is_void IS NOT TRUE")
        .groupBy(
            "inn", F.date_format("op_date", "yyyy-MM").alias("op_month"), "currency"
        )
        .agg(
            F.count("*").alias("op_count"),
            F.sum(F.col("amount").cast("decimal(38,2)")).alias("net_amount"),
        )
    )
    latest_profiles_df = profiles.filter(
        F.col("snapshot_at") == profiles.select(F.max("snapshot_at")).scalar()
    )
    size_classes_df = latest_profiles_df.groupBy("inn").agg(
        F.max("size_class").alias("size_class")
    )
    return lookup(turnover_df, size_classes_df, ["inn"], "left").select(
        "inn", "op_month", "currency", "size_class", "op_count", "net_amount"
    )


def export_derived_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly turnover query result, keeping amounts as exact decimals."""
    workspace = Workspace(spark, data_dir, get_max_writers(spark))
    target = workspace.target("monthly_turnover")
    turnover_df = monthly_turnover(
        workspace.read("postings"), workspace.read("company_profiles")
    )
    publish(turnover_df, target, "net_amount: decimal(38,2)")
    return target.read()


def export_mart_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a batch of mart tables, one of which no longer exists, and report each result."""
    workspace = Workspace(spark, data_dir)
    names = [
        "account_months",
        "company_features",
        "retired_table",
        "company_profiles",
        "postings",
    ]

    def build_export(name: str) -> Export:
        source = (
            f"{workspace.warehouse}.{name}"
            if name == "retired_table"
            else workspace.table(name)
        )
        target = (
            workspace.served_accounts()
            if name == "account_months"
            else workspace.target(name)
        )
        return Export(source, target)

    exports = run_concurrently(spark, build_export, names)
    return union_all(
        prepend_literal_columns(
            build_export_report(spark, export.target, result), source_name=name
        )
        for name, export, result in zip(names, exports, run_exports(spark, exports))
    )


def export_test_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and count all postings and accounts for a deterministic 10% sample of companies."""
    workspace = Workspace(spark, data_dir)

    def export_sample(name: str) -> DataFrame:
        target = workspace.target(name)
        publish(sample_by_key(workspace.read(name), "inn", 0.1), target)
        return prepend_literal_columns(target.read().select("inn"), source=name)

    return (
        union_all(
            run_concurrently(spark, export_sample, ["postings", "account_months"])
        )
        .groupBy("inn")
        .agg(
            F.expr("count_if(source = 'postings') AS posting_rows"),
            F.expr("count_if(source = 'account_months') AS account_rows"),
        )
    )
