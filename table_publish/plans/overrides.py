"""Plan the type mapping for each scheduled run and detect schema drift in targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from table_publish.functions.parameters import parameter, trimmed
from table_publish.operators.skew import lookup


def default_type_name(data_type: Column | str, floating: str = "float") -> Column:
    """Map a source type name, or any of its aliases, to the default target type name."""
    type_name = F.lower(data_type)
    is_floating = type_name.isin("float", "double", "double precision", "numeric")
    return (
        F.when(type_name == "bigint", "bigint")
        .when(type_name.isin("smallint", "int", "integer"), "integer")
        .when(is_floating | type_name.startswith("decimal"), floating)
        .otherwise("text")
    )


def audit_overrides(runs: DataFrame, columns: DataFrame) -> DataFrame:
    """Classify each entry in each run's type overrides.

    `verdict` is the first match among 'malformed', 'superseded' (by a later entry for the same
    column), 'unknown_column' and 'applied'.
    """
    raw_entries = F.posexplode(F.split(parameter("type_overrides"), ";")).alias(
        "position", "piece"
    )
    entries = (
        runs.select("run_id", "table_id", raw_entries)
        .filter(trimmed("piece") != "")
        .select(
            "run_id",
            "table_id",
            "position",
            _parse_override_entry(F.col("piece")).alias("entry"),
        )
        .selectExpr("run_id", "table_id", "position + 1 AS entry_no", "entry.*")
    )
    known_columns = columns.selectExpr(
        "table_id", "lower(column_name) AS column_name", "true AS known"
    )
    entries = lookup(
        entries, known_columns.distinct(), ["table_id", "column_name"], "left"
    )

    # Window partitions stay small: all of a run's entries come from a single row's string.
    column_window = Window.partitionBy("run_id", "column_name")
    last_valid_entry_no = F.max(F.when(F.col("is_valid"), F.col("entry_no"))).over(
        column_window
    )
    verdict = (
        F.when(~F.col("is_valid"), "malformed")
        .when(F.col("entry_no") < last_valid_entry_no, "superseded")
        .when(F.col("known").isNull(), "unknown_column")
        .otherwise("applied")
    )
    return entries.select(
        "run_id", "entry_no", "column_name", "target_type", verdict.alias("verdict")
    )


def planned_type_lists(runs: DataFrame, columns: DataFrame) -> DataFrame:
    """Build the list of non-text column types used to create each run's target.

    Schedules repeat the same exports, so the list is computed only once per distinct source table
    and override string.
    """
    export_keys = ["table_id", "type_overrides"]
    runs = runs.select("run_id", *export_keys).fillna("", "type_overrides")
    type_lists = _with_type_lists(runs.select(export_keys).distinct(), columns)
    return lookup(runs, type_lists, export_keys).drop("type_overrides")


def find_schema_drift(
    runs: DataFrame, columns: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find column positions where source and target schemas differ, for runs without overrides.

    `finding` is the first match among 'source_only', 'target_only', 'name_differs' and
    'type_differs'.
    """
    exports = (
        runs.filter(parameter("type_overrides").isNull())
        .select(
            "table_id",
            parameter("target_schema").alias("schema_name"),
            parameter("target_table").alias("table_name"),
        )
        .dropna()
        .distinct()
    )
    exports = lookup(
        exports, columns.select("table_id").distinct(), ["table_id"], "semi"
    )
    target_metadata = targets.select(
        "schema_name", "table_name", "target_id", "column_list"
    )
    export_targets = lookup(exports, target_metadata, ["schema_name", "table_name"])

    expected = columns.select(
        "table_id",
        "column_no",
        F.col("column_name").alias("source_column"),
        default_type_name("data_type", floating="double precision").alias(
            "expected_type"
        ),
    )
    actual = export_targets.selectExpr(
        "table_id", "target_id", "posexplode(column_list)"
    ).selectExpr(
        "table_id",
        "target_id",
        "pos + 1 AS column_no",
        "col.column_name AS target_column",
        "col.data_type AS actual_type",
        "true AS in_target",
    )
    finding_sql = """
        CASE WHEN in_target IS NULL THEN 'source_only'
             WHEN expected_type IS NULL THEN 'target_only'
             WHEN (lower(source_column) = lower(target_column)) IS NOT TRUE THEN 'name_differs'
             WHEN (actual_type = expected_type) IS NOT TRUE THEN 'type_differs' END
    """
    join_keys = ["table_id", "target_id", "column_no"]
    return (
        lookup(export_targets.select("table_id", "target_id"), expected, ["table_id"])
        .join(actual, join_keys, "full")
        .selectExpr(
            *join_keys, f"{finding_sql} AS finding", "source_column", "target_column"
        )
        .dropna(subset="finding")
    )


def _with_type_lists(exports: DataFrame, columns: DataFrame) -> DataFrame:
    """Add `type_list` and `text_columns` to each export whose table has columns.

    Each table's columns are collected into one array, about the size of the resulting type list.
    """
    column_struct = F.struct(
        "column_no",
        F.lower("column_name").alias("name"),
        default_type_name("data_type").alias("type"),
    )
    tables = columns.groupBy("table_id").agg(
        F.sort_array(F.collect_list(column_struct)).alias("columns")
    )

    # Reverse the entries so that the last override for a column takes precedence.
    entries = F.transform(
        F.reverse(F.split("type_overrides", ";")), _parse_override_entry
    )
    entries = F.filter(entries, lambda entry: entry.is_valid)

    def build_column_ddl(column: Column) -> Column:
        position = F.array_position("entries.column_name", column["name"]).cast("int")
        type_name = F.coalesce(
            F.get("entries", position - 1).target_type, column["type"]
        )
        return F.concat(column["name"], F.lit(" "), F.nullif(type_name, F.lit("text")))

    return (
        lookup(exports, tables, ["table_id"])
        .withColumn("entries", entries)
        .withColumn(
            "declared", F.array_compact(F.transform("columns", build_column_ddl))
        )
        .selectExpr(
            *exports.columns,
            "array_join(declared, ', ') AS type_list",
            "cast(size(columns) - size(declared) AS bigint) AS text_columns",
        )
    )


def _parse_override_entry(piece: Column) -> Column:
    """Parse a `column: type` entry, splitting on the first ':'."""
    column_name = F.lower(trimmed(F.substring_index(piece, ":", 1)))
    type_name = F.lower(trimmed(F.get(F.split(piece, ":", 2), 1)))
    is_valid = (column_name != "") & type_name.isNotNull() & (type_name != "")
    return F.struct(
        column_name.alias("column_name"),
        type_name.alias("target_type"),
        is_valid.alias("is_valid"),
    )
