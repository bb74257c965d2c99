"""Per-column profiling reports for a source. Each is a single scan with map-side aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from table_publish.functions.casts import convert, to_text
from table_publish.functions.names import literal, quote
from table_publish.operators.type_mapping import TypeMappingLike, to_type_mapping

# Number of significant decimal digits that a double is guaranteed to preserve.
DOUBLE_DIGITS = 15

# Sketch sizes: a standard error of 0.6% for distinct counts, and under 0.1% for ranks.
_DISTINCT_SKETCH_BITS = 15
_QUANTILE_SKETCH_SIZE = 4096


def aggregate_per_column(
    df: DataFrame, report_ddl: str, agg_exprs: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Aggregate `df` in a single pass, returning one row per column.

    The result has `column_name` followed by the fields of `report_ddl`. `agg_exprs` maps each
    column name to one SQL expression per field of `report_ddl`.
    """
    schema = StructType.fromDDL(f"column_name string, {report_ddl}")
    structs = (
        f"struct({literal(name)}, {', '.join(exprs)})"
        for name, exprs in agg_exprs.items()
    )
    array_expr = f"cast(array({', '.join(structs)}) AS array<{schema.simpleString()}>)"
    return df.agg(F.expr(array_expr).alias("report")).select(F.inline("report"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, max string length and distinct count estimate."""

    def build_agg_exprs(field: StructField) -> list[str]:
        col = quote(field.name)
        max_length = (
            f"max(length({col}))" if isinstance(field.dataType, StringType) else "NULL"
        )
        hash_input = (
            col if isinstance(field.dataType, AtomicType) else f"to_json({col})"
        )
        hashed = f"if({col} IS NULL, NULL, xxhash64({hash_input}))"
        sketch = f"hll_sketch_agg({hashed}, {_DISTINCT_SKETCH_BITS})"
        return [
            "count(*)",
            f"count(*) - count({col})",
            max_length,
            f"hll_sketch_estimate({sketch})",
        ]

    report_ddl = (
        "row_count bigint, null_count bigint, max_length int, distinct_estimate bigint"
    )
    return aggregate_per_column(
        df, report_ddl, {field.name: build_agg_exprs(field) for field in df.schema}
    )


def summarize_column_contents(df: DataFrame) -> DataFrame:
    """Return each column's position, type, non-null count and maximum numeric or string value."""

    def build_agg_exprs(position: int, field: StructField) -> list[str]:
        col, data_type = quote(field.name), field.dataType
        max_number = f"max({col})" if isinstance(data_type, NumericType) else "NULL"
        max_text = f"max({col})" if isinstance(data_type, StringType) else "NULL"
        return [
            str(position),
            literal(data_type.simpleString()),
            f"count({col})",
            max_number,
            max_text,
        ]

    return aggregate_per_column(
        df,
        "column_no int, data_type string, filled_count bigint,"
        " greatest_number double, greatest_text string",
        {
            field.name: build_agg_exprs(position, field)
            for position, field in enumerate(df.schema, 1)
        },
    )


def compute_split_bounds(
    df: DataFrame, columns: Sequence[str], num_ranges: int
) -> DataFrame:
    """Compute the bounds that split each given integer column into `num_ranges` similar-sized parts.

    The KLL sketch operates on bigints directly. `approx_percentile` converts to double, so for
    large ids it would return values that are not in the data.
    """
    probabilities = ", ".join(f"{i / num_ranges}D" for i in range(1, num_ranges))

    def build_agg_exprs(col: str) -> list[str]:
        sketch = f"kll_sketch_agg_bigint({col}, {_QUANTILE_SKETCH_SIZE})"
        quantiles = f"kll_sketch_get_quantile_bigint({sketch}, array({probabilities}))"
        return [
            f"if(count({col}) > 0, {quantiles}, array_repeat(NULL, {num_ranges - 1}))"
        ]

    return (
        aggregate_per_column(
            df,
            "cuts array<bigint>",
            {name: build_agg_exprs(quote(name)) for name in columns},
        )
        .selectExpr("column_name", "posexplode(cuts) AS (position, cut_value)")
        .selectExpr("column_name", "position + 1 AS cut_no", "cut_value")
    )


def suggest_types(df: DataFrame) -> DataFrame:
    """Count the values in each string column that round-trip through int, bigint and date.

    `suggested_type` is the first of these types that fits every value, or 'text' otherwise.
    """
    candidates = {"int": IntegerType(), "bigint": LongType(), "date": DateType()}

    def build_agg_exprs(col: str) -> list[str]:
        # Failed casts are slow, so filter out most invalid values with a regex first.
        patterns = {"int": r"-?\d{1,10}", "bigint": r"-?\d{1,19}", "date": None}
        casts = [
            convert(col, StringType(), dtype, patterns[n])
            for n, dtype in candidates.items()
        ]
        return [
            f"count({col})",
            *(f"count_if(cast({expr} AS string) = {col})" for expr in casts),
        ]

    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    report_ddl = "filled_count bigint, " + ", ".join(
        f"{name}_count bigint" for name in candidates
    )
    when_clauses = " ".join(f"WHEN {name}_count THEN '{name}'" for name in candidates)
    return aggregate_per_column(
        df, report_ddl, {c: build_agg_exprs(quote(c)) for c in string_cols}
    ).selectExpr(
        "*",
        f"CASE filled_count WHEN 0 THEN 'text' {when_clauses} ELSE 'text' END AS suggested_type",
    )


def profile_decimal_precision(df: DataFrame) -> DataFrame:
    """Count the values in each decimal column that may lose precision when cast to double."""
    decimal_fields = [
        field for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    select_exprs, agg_exprs = [], {}
    for position, field in enumerate(decimal_fields):
        text = to_text(quote(field.name), field.dataType)
        precision = f"digits_{position}"
        scale = f"places_{position}"
        select_exprs += [
            f"length(replace(btrim({text}, '-0.'), '.')) AS {precision}",
            f"length(trim(TRAILING '0' FROM right({text}, {field.dataType.scale}))) AS {scale}",
        ]
        at_risk = f"count_if({precision} > {DOUBLE_DIGITS})"
        agg_exprs[field.name] = [
            f"count({precision})",
            at_risk,
            f"max({precision})",
            f"max({scale})",
        ]
    report_ddl = (
        "filled_count bigint, at_risk_count bigint, max_digits int, max_places int"
    )
    report_df = aggregate_per_column(
        df.selectExpr(*select_exprs), report_ddl, agg_exprs
    )
    return report_df.selectExpr("*", "at_risk_count > 0 AS needs_override")


def count_conversion_failures(df: DataFrame, types: TypeMappingLike) -> DataFrame:
    """Return each column's mapped type, the rule that chose it and its conversion failure count."""
    agg_exprs = {
        mapping.name: [
            literal(mapping.source_type.simpleString()),
            literal(mapping.target_type.simpleString()),
            literal(mapping.rule),
            f"count_if({mapping.fails})",
        ]
        for mapping in to_type_mapping(types).plan(df.schema)
    }
    report_ddl = "source_type string, target_type string, rule string, bad_rows bigint"
    return aggregate_per_column(df, report_ddl, agg_exprs)


def audit_filled_values(
    live: DataFrame, staged: DataFrame, least_share: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Check that each column's non-null count in `staged` is at least `least_share` of `live`'s."""
    combined_df = live.selectExpr("true AS _live", "*").union(
        staged.selectExpr("false AS _live", "*")
    )
    agg_exprs = {
        name: [
            f"count_if({side} AND {quote(name)} IS NOT NULL)"
            for side in ("_live", "NOT _live")
        ]
        for name in live.columns
    }
    meets_threshold = f"staged_filled * {least_share.denominator} >= main_filled * {least_share.numerator}"
    report_df = aggregate_per_column(
        combined_df, "main_filled bigint, staged_filled bigint", agg_exprs
    )
    return report_df.selectExpr("*", f"{meets_threshold} AS passed")
