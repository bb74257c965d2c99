"""Preflight checks that find scheduled runs the export would reject, before they are due."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from table_publish.functions.casts import is_unsupported_conversion
from table_publish.functions.column_types import (
    get_type_family_by_name,
    is_supported_type_name,
)
from table_publish.functions.parameters import parameter
from table_publish.operators.skew import lookup
from table_publish.plans.overrides import audit_overrides
from table_publish.plans.partitions import plan_latest_partitions
from table_publish.plans.runs import source_mode
from table_publish.sources.sample import decode_samples
from table_publish.targets.base import Role
from table_publish.targets.dialects import POSTGRESQL

_REQUIRED_PARAMETERS = ("target_schema", "target_table", "db_url")


def find_refused_runs(
    runs: DataFrame,
    tables: DataFrame,
    columns: DataFrame,
    partitions: DataFrame,
    targets: DataFrame,
) -> DataFrame:
    """List each `problem` that would cause a run to be rejected, with a `detail` that locates it.

    missing_parameter   the parameter name
    name_too_long       the parameter name, if the database would truncate a derived identifier
    malformed_override  the entry number
    unknown_type        the entry number, for an override that applies to a source column
    impossible_cast     the column, if it cannot be cast to its override type, then the target type
    column_mismatch     the first position where source and existing target column names differ
    bad_sample          no detail
    unknown_source      no detail
    no_partition        the source name, if a latest-partition export would find no partition

    For runs with an inline sample, its columns (all text) are used as the source schema.
    """
    samples = runs.select("run_id", parameter("sample_data").alias("sample")).dropna()
    valid_samples = decode_samples(samples, "sample").filter("size(names) > 0")
    invalid_samples = samples.join(valid_samples, "run_id", "anti").select(
        "run_id", F.lit("bad_sample")
    )
    overrides = audit_overrides(runs, columns.limit(0))
    malformed_overrides = overrides.filter("verdict = 'malformed'")
    active_overrides = overrides.filter("verdict NOT IN ('malformed', 'superseded')")
    return (
        _find_parameter_problems(runs)
        .union(
            malformed_overrides.selectExpr(
                "run_id", "'malformed_override'", "string(entry_no)"
            )
        )
        .union(invalid_samples.withColumn("detail", F.lit(None)))
        .union(_find_source_problems(runs, tables, partitions))
        .union(
            _find_column_problems(
                _planned_columns(runs, valid_samples, columns, targets),
                active_overrides,
            )
        )
    )


def _find_parameter_problems(runs: DataFrame) -> DataFrame:
    max_name_bytes = POSTGRESQL.max_name_bytes
    byte_limits = {
        "target_schema": max_name_bytes,
        "target_table": max_name_bytes - len(Role.BACKUP.value),
    }
    null_checks = [
        ("missing_parameter", parameter(key).isNull(), key)
        for key in _REQUIRED_PARAMETERS
    ]
    length_checks = [
        ("name_too_long", F.octet_length(parameter(key)) > n, key)
        for key, n in byte_limits.items()
    ]
    problems = [
        F.when(
            condition,
            F.struct(F.lit(problem).alias("problem"), F.lit(key).alias("detail")),
        )
        for problem, condition, key in null_checks + length_checks
    ]
    return runs.select("run_id", F.inline(F.array_compact(F.array(problems))))


def _find_source_problems(
    runs: DataFrame, tables: DataFrame, partitions: DataFrame
) -> DataFrame:
    table_runs = runs.select("run_id", "table_id", source_mode()).filter(
        "source_mode != 'sample'"
    )
    problem_sql = """
        CASE WHEN source_name IS NULL THEN 'unknown_source'
             WHEN source_mode = 'latest_partition' AND latest_spec IS NULL THEN 'no_partition' END
    """
    return (
        lookup(
            table_runs, plan_latest_partitions(tables, partitions), ["table_id"], "left"
        )
        .selectExpr("run_id", f"{problem_sql} AS problem", "source_name AS detail")
        .dropna(subset="problem")
    )


def _planned_columns(
    runs: DataFrame, samples: DataFrame, columns: DataFrame, targets: DataFrame
) -> DataFrame:
    """Pair the `source` and `target` columns by position for each run that has a source."""
    table_columns = F.sort_array(
        F.collect_list(F.struct("column_no", "column_name", "data_type"))
    )
    table_columns = F.transform(
        table_columns, lambda column: column.dropFields("column_no")
    ).alias("listed")
    sample_columns_sql = "transform(names, n -> struct(n AS column_name, 'text' AS data_type)) AS sampled"
    planned_runs = runs.select(
        "run_id",
        F.when(source_mode() != "sample", F.col("table_id")).alias("table_id"),
        F.lower(parameter("target_schema")).alias("schema_name"),
        F.lower(parameter("target_table")).alias("table_name"),
    ).join(samples.selectExpr("run_id", sample_columns_sql), "run_id", "left")
    planned_runs = lookup(planned_runs, targets, ["schema_name", "table_name"], "left")
    planned_runs = lookup(
        planned_runs,
        columns.groupBy("table_id").agg(table_columns),
        ["table_id"],
        "left",
    )
    column_pairs_sql = """
        zip_with(coalesce(sampled, listed), coalesce(column_list, array()),
                 (source, target) -> struct(source, target))
    """
    return planned_runs.selectExpr(
        "run_id",
        "column_list IS NOT NULL AS has_target",
        f"posexplode({column_pairs_sql})",
    ).selectExpr("run_id", "has_target", "pos + 1 AS column_no", "col.*")


def _find_column_problems(column_pairs: DataFrame, overrides: DataFrame) -> DataFrame:
    columns = column_pairs.withColumn("column_name", F.lower("source.column_name"))
    is_supported = is_supported_type_name(F.col("target_type"))
    source_family = get_type_family_by_name("source.data_type")
    target_family = get_type_family_by_name("target.data_type")
    override_family = F.when(
        is_supported, get_type_family_by_name("target_type", is_override=True)
    )
    mapped_family = F.when(F.isnull("entry_no"), source_family).when(
        is_supported, get_type_family_by_name("target_type")
    )
    name_differs = F.col("has_target") & ~F.col("column_name").eqNullSafe(
        F.lower("target.column_name")
    )

    def collect_set_if(condition: Column, value_col: str) -> Column:
        return F.collect_set(F.when(condition, F.col(value_col).cast("string")))

    problems = columns.join(overrides, ["run_id", "column_name"], "left").groupBy(
        "run_id"
    )
    problems = problems.agg(
        F.min(F.when(name_differs, F.col("column_no")))
        .cast("string")
        .alias("mismatch"),
        collect_set_if(~is_supported, "entry_no").alias("unknown"),
        collect_set_if(
            is_unsupported_conversion(source_family, override_family), "column_name"
        ).alias("to_override"),
        collect_set_if(
            is_unsupported_conversion(mapped_family, target_family), "column_name"
        ).alias("to_target"),
    )
    return problems.selectExpr(
        "run_id",
        """
        stack(3, 'column_mismatch', array_compact(array(mismatch)), 'unknown_type', unknown,
              'impossible_cast', array_union(to_override, nvl2(mismatch, array(), to_target)))
        AS (problem, details)
        """,
    ).selectExpr("run_id", "problem", "explode(details)")
