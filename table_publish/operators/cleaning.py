"""Remove invalid characters and quarantine rows that a target would reject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from table_publish.functions.column_types import stored_type
from table_publish.functions.names import literal, quote
from table_publish.operators.publish import Match, Published, match_columns, publish
from table_publish.operators.type_mapping import (
    ALL_TEXT,
    TypeMappingLike,
    to_type_mapping,
)
from table_publish.targets.base import Target


def remove_nul(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Remove U+0000, which PostgreSQL rejects, from every string column.

    Apply the type mapping first, so that nested and binary values are already strings. `count_as`
    names an added column with the number of characters removed from each row.
    """
    select_exprs, count_exprs = [], ["0"]
    for field in df.schema:
        quoted_name = quote(field.name)
        if isinstance(field.dataType, StringType):
            cleaned_expr = f"replace({quoted_name}, chr(0))"
            select_exprs.append(f"{cleaned_expr} AS {quoted_name}")
            count_exprs.append(
                f"zeroifnull(octet_length({quoted_name}) - octet_length({cleaned_expr}))"
            )
        else:
            select_exprs.append(quoted_name)
    if count_as is not None:
        select_exprs.append(f"{' + '.join(count_exprs)} AS {quote(count_as)}")
    return df.selectExpr(*select_exprs)


def publish_with_quarantine(
    source_df: DataFrame,
    target: Target,
    rejects: Target,
    types: TypeMappingLike = None,
    *,
    match: Match = Match.NAME_AND_ORDER,
) -> Published:
    """Publish the rows that pass type conversion and quarantine the rest in `rejects`.

    Rejected rows keep their original values as strings and gain `bad_columns`, a comma-separated
    list of the columns that failed. They are published first, so that no row is silently dropped.
    The source is scanned twice rather than materialised.
    """
    mapping, target_types = to_type_mapping(types), {}
    target.recover()
    if target.exists():
        target_fields = match_columns(source_df.columns, target.peek().schema, match)
        target_types = {
            name: stored_type(field) for name, field in target_fields.items()
        }
    checked_columns = [
        column
        for column in mapping.plan(source_df.schema, target_types)
        if column.can_fail
    ]
    is_invalid = " OR ".join(column.fails for column in checked_columns) or "false"
    bad_column_args = "".join(
        f", if({column.fails}, {literal(column.name)}, NULL)"
        for column in checked_columns
    )

    rejected_df = source_df.filter(is_invalid).selectExpr(
        "*", f"concat_ws(','{bad_column_args}) AS bad_columns"
    )
    publish(rejected_df, rejects, ALL_TEXT)
    return publish(
        source_df.filter(f"NOT ({is_invalid})"), target, mapping, match=match
    )
