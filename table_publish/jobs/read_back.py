"""Helpers for reading back and summarizing the tables that jobs publish."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from table_publish.operators.publish import Published
from table_publish.targets.base import Role, Target
from table_publish.targets.catalog import CatalogTarget


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def prepend_literal_columns(df: DataFrame, **literals: object) -> DataFrame:
    """Add literal columns before the existing columns of `df`."""
    return df.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )


def read_target_tables(target: Target) -> DataFrame:
    """Union a target's existing main, staging and backup tables, prepending `table_role`."""
    existing_roles = filter(target.exists, Role)
    return union_all(
        prepend_literal_columns(target.read(role), table_role=role.label)
        for role in existing_roles
    )


def count_accounts_by_month(target: Target) -> DataFrame:
    """Count rows and active accounts per month in each of a target's tables."""
    return (
        read_target_tables(target)
        .groupBy("table_role", "mon")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count_if(active_flag = 1) AS active_rows"),
        )
    )


def count_main_and_backup_rows(target: Target) -> DataFrame:
    """Return one row with `main_rows` and `backup_rows`, each null if its table does not exist."""
    count_exprs = [
        (
            f"count_if(table_role = '{role.label}')"
            if target.exists(role)
            else "bigint(NULL)"
        )
        for role in (Role.MAIN, Role.BACKUP)
    ]
    return (
        read_target_tables(target)
        .selectExpr(*count_exprs)
        .toDF("main_rows", "backup_rows")
    )


def build_export_report(
    spark: SparkSession, target: Target, result: Published | Exception
) -> DataFrame:
    """Return a one-row summary of the target after an export, with null metrics on failure."""
    if isinstance(result, Published):
        column_types = [type_name for _, type_name in target.peek().dtypes]
        column_counts = F.lit(len(column_types)), F.lit(column_types.count("string"))
        report_df = count_main_and_backup_rows(target).select(
            F.lit(result.outcome), "main_rows", *column_counts, "backup_rows"
        )
    else:
        report_df = spark.sql(
            "VALUES ('failed', bigint(NULL), int(NULL), int(NULL), bigint(NULL))"
        )
    return report_df.toDF(
        "outcome", "target_rows", "column_count", "text_columns", "backup_rows"
    )


def count_rows_by_writer(target: CatalogTarget) -> DataFrame:
    """Count the rows written by each of a target's `max_writers` tasks in the last load."""
    # Each file name contains the index of the task that wrote it, as in part-00003-....
    file_counts = (
        target.spark.table(target.name()).groupBy("_metadata.file_name").count()
    )
    writer_counts = file_counts.selectExpr(
        "int(split(file_name, '-')[1]) + 1 AS writer_no", "count"
    )
    zero_counts = target.spark.range(1, target.max_writers + 1, 1, 1).selectExpr(
        "int(id)", "0L"
    )
    return (
        writer_counts.union(zero_counts)
        .groupBy("writer_no")
        .agg(F.sum("count").alias("row_count"))
    )
