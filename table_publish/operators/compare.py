"""Compare two tables with the same columns. All comparisons are null-safe.

Both sides are unioned and aggregated rather than joined. The rows are shuffled once, and partial
aggregation collapses any number of duplicate rows or keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_publish.functions.casts import to_text
from table_publish.functions.names import literal, quote


def row_diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between the two sides.

    `change_kind` is 'added' or 'removed', and `copies` is the absolute difference in counts.
    """
    return (
        _count_rows_by_side(old_df, new_df)
        .filter("_old != _new")
        .selectExpr(
            *map(quote, old_df.columns),
            "if(_new > _old, 'added', 'removed') AS change_kind",
            "abs(_new - _old) AS copies",
        )
    )


def reconcile(
    source_df: DataFrame, target_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Return the source, target and one-to-one matched row counts per group, with a `verdict`."""
    verdict_expr = """
        CASE WHEN target_rows = 0 THEN 'missing'
             WHEN source_rows = 0 THEN 'extra'
             WHEN matched_rows = source_rows AND matched_rows = target_rows THEN 'equal'
             ELSE 'differs' END
    """
    return (
        _count_rows_by_side(target_df, source_df)
        .groupBy(*map(quote, group_by))
        .agg(
            F.sum("_new").alias("source_rows"),
            F.sum("_old").alias("target_rows"),
            F.sum(F.least("_old", "_new")).alias("matched_rows"),
        )
        .withColumn("verdict", F.expr(verdict_expr))
    )


def cell_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changed values, as strings, for keys with exactly one distinct row per side."""
    value_fields = [field for field in old_df.schema if field.name not in keys]
    keys = [quote(name) for name in keys]
    row_struct = f"struct({', '.join(quote(field.name) for field in value_fields)})"

    def build_unique_row_expr(side: str) -> str:
        min_row, max_row = (
            f"{agg}(if({side} = 1, {row_struct}, NULL))" for agg in ("min", "max")
        )
        return f"if({min_row} = {max_row}, {min_row}, NULL) AS {side}"

    cell_exprs = []
    for field in value_fields:
        old_value, new_value = (
            f"{side}.{quote(field.name)}" for side in ("_old", "_new")
        )
        cell_exprs.append(
            f"struct({literal(field.name)} AS column_name,"
            f" {to_text(old_value, field.dataType)} AS old_value,"
            f" {to_text(new_value, field.dataType)} AS new_value,"
            f" {old_value} <=> {new_value} AS _same)"
        )
    return (
        _union_sides(old_df, new_df)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.expr(build_unique_row_expr("_old")), F.expr(build_unique_row_expr("_new"))
        )
        .filter("_old != _new")
        .selectExpr(*keys, f"inline(array({', '.join(cell_exprs)}))")
        .filter("NOT _same")
        .drop("_same")
    )


def fingerprint(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute a `row_count` and an order-independent `checksum` for a table or each of its groups.

    No input rows are shuffled. The collision probability is about 1 in 2^64.
    """
    hash_args = ", ".join(
        f"{quote(name)}, {quote(name)} IS NULL" for name in df.columns
    )
    checksum = F.expr(
        f"zeroifnull(sum(cast(xxhash64({hash_args}) AS decimal(28,0)))) AS checksum"
    )
    return df.groupBy(*map(quote, group_by)).agg(
        F.count("*").alias("row_count"), checksum
    )


def _union_sides(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    old_df = old_df.selectExpr("*", "1 AS _old", "0 AS _new")
    return old_df.unionByName(new_df.selectExpr("*", "0 AS _old", "1 AS _new"))


def _count_rows_by_side(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row with its count on each side, as `_old` and `_new`."""
    grouped = _union_sides(old_df, new_df).groupBy(*map(quote, old_df.columns))
    return grouped.agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
