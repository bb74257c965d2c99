"""Jobs covering the default type mapping, overrides, and the three conversion error policies."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from table_publish.concurrency import run_concurrently
from table_publish.errors import ConversionError
from table_publish.functions.casts import ISO_DATE
from table_publish.jobs.read_back import prepend_literal_columns, union_all
from table_publish.jobs.workspace import Workspace, read_table
from table_publish.operators.cleaning import publish_with_quarantine
from table_publish.operators.profile import (
    summarize_column_contents,
    count_conversion_failures,
)
from table_publish.operators.publish import publish
from table_publish.operators.type_mapping import (
    ALL_TEXT,
    TypeMapping,
    TypeMappingLike,
    map_types,
)
from table_publish.plans.overrides import default_type_name


def type_map_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default mapping to the company features, which cover every numeric type."""
    return map_types(read_table(spark, data_dir, "company_features"))


def type_map_nested_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the profiles' array, map, struct, binary, date and boolean columns to text."""
    return map_types(read_table(spark, data_dir, "company_profiles"))


def type_map_native_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the postings losslessly, using overrides with native PostgreSQL type names."""
    overrides = (
        "op_id: int8; revision: int2; op_ts: timestamp with time zone; "
        "loaded_at: timestamp without time zone; amount: numeric(18, 2); currency: varchar; "
        "op_kind: int4; is_void: BOOL; purpose: bytea; op_date: date"
    )
    return _export_and_read_back(spark, data_dir, "postings", overrides)


def type_map_all_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every company feature column as text to avoid losing precision."""
    return _export_and_read_back(spark, data_dir, "company_features", ALL_TEXT)


def type_map_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the wide signals table and report each target column's type and statistics."""
    summary = summarize_column_contents(
        _export_and_read_back(spark, data_dir, "company_signals", None)
    )
    return summary.select(
        "column_no",
        "column_name",
        default_type_name("data_type").alias("target_type"),
        "filled_count",
        "greatest_number",
        "greatest_text",
    )


def type_mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run overrides and report each column's type, mapping rule and conversion failures."""
    overrides = (
        "inn: varchar(12); acc_num: char(20); active_flag: bool; avg_fl_age: tinyint"
    )
    return count_conversion_failures(
        read_table(spark, data_dir, "account_months"), overrides
    )


def export_with_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the account months with overrides for mixed-case, duplicate and unknown columns."""
    overrides = (
        "Acc_Date_Op: text; active_flag: bigint; ACTIVE_FLAG : Text; "
        "avg_fl_age:decimal(38,18); no_such_column: int;"
    )
    return _export_and_read_back(spark, data_dir, "account_months", overrides)


def export_lenient_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the account months with casts across type families. Invalid values become null."""
    mapping = TypeMapping(
        "inn: int; mon: timestamp; acc_date_op: decimal(38,18); active_flag: bool; "
        "avg_fl_age: text; avg_fl_age_group: bigint",
        on_error="null",
        patterns={"mon": ISO_DATE},
    )
    return _export_and_read_back(spark, data_dir, "account_months", mapping)


def export_strict_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of five overrides pass an initial load that fails on any invalid value."""
    workspace = Workspace(spark, data_dir)
    accounts = workspace.read("account_months")

    def run_load(override: tuple[str, str]) -> DataFrame:
        name, type_name = override
        target = workspace.target(f"accounts_{name}_{type_name}")
        types = f"{name}: {type_name}"
        with suppress(ConversionError):
            publish(accounts, target, types)
        published = target.exists()
        target_rows = (
            target.read().selectExpr("count(*)").scalar() if published else F.lit(None)
        )
        return count_conversion_failures(accounts.select(name), types).select(
            "column_name",
            "target_type",
            "bad_rows",
            F.lit(published).alias("published"),
            target_rows.cast("bigint").alias("target_rows"),
        )

    overrides = [
        ("inn", "int"),
        ("acc_id", "int"),
        ("acc_id", "bigint"),
        ("active_flag", "smallint"),
        ("avg_fl_age", "smallint"),
    ]
    return union_all(run_concurrently(spark, run_load, overrides))


def export_sized_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the postings with three sets of varchar(n) overrides. Any oversized value fails a load.

    Reports the oversized row count and target statistics for each load and overridden column.
    """
    workspace = Workspace(spark, data_dir)
    postings = workspace.read("postings")
    overrides_by_load = {
        1: "currency: VARCHAR(3); purpose: varchar(40000); op_date: varchar(10)",
        2: "inn: varchar(12)",
        3: "channel: varchar(64); purpose: varchar(64)",
    }

    def run_load(load_no: int) -> DataFrame:
        target = workspace.target(f"postings_{load_no}")
        mapping = TypeMapping(overrides_by_load[load_no])
        with suppress(ConversionError):
            publish(postings, target, mapping)
        # A published load has no oversized values, so only one table needs to be scanned.
        if target.exists():
            df, metrics_sql = (
                target.read(),
                "0L, true, count(*), zeroifnull(sum(length({name})))",
            )
        else:
            df, metrics_sql = (
                postings,
                "count_if({fails}), false, bigint(NULL), bigint(NULL)",
            )
        struct_exprs = [
            f"struct('{column_plan.name}', {column_plan.target_type.length},"
            f" {metrics_sql.format(name=column_plan.name, fails=column_plan.fails)})"
            for column_plan in mapping.plan(postings.schema)
            if column_plan.rule == "override"
        ]
        report = df.selectExpr(f"array({', '.join(struct_exprs)}) AS lines").selectExpr(
            "inline(lines)"
        )
        return prepend_literal_columns(report, load_no=load_no).toDF(
            *("load_no", "column_name", "size_limit", "too_long_rows"),
            *("published", "target_rows", "target_chars"),
        )

    return union_all(run_concurrently(spark, run_load, overrides_by_load))


def export_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the account months with four overrides, quarantining rows that fail to convert.

    Returns the union of the target and quarantine tables, with the overridden columns as text.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.target("accounts")
    quarantine = workspace.target("accounts_rejected")
    overrides = (
        "inn: bigint; acc_id: bigint; avg_fl_age: smallint; avg_fl_age_group: int"
    )
    publish_with_quarantine(
        workspace.read("account_months"), target, quarantine, overrides
    )
    columns = ["mon", "inn", "acc_id", "avg_fl_age", "avg_fl_age_group"]
    loaded = prepend_literal_columns(
        map_types(target.read().select(columns), ALL_TEXT), table_role="main"
    )
    rejected = prepend_literal_columns(
        quarantine.read().select(*columns, "bad_columns"), table_role="rejected"
    )
    return loaded.unionByName(rejected, allowMissingColumns=True)


def _export_and_read_back(
    spark: SparkSession, data_dir: str, name: str, types: TypeMappingLike
) -> DataFrame:
    """Publish an input table to a new target and read it back."""
    workspace = Workspace(spark, data_dir)
    target = workspace.target(name)
    publish(workspace.read(name), target, types)
    return target.read()
