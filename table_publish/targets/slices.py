"""Split a database table into roughly equal slices for parallel JDBC reads, one per connection.

The boundaries are sample quantiles. Spark's JDBC source uses a fixed stride from the minimum to the
maximum, so a single outlier can put nearly all rows in one slice. When a boundary falls within a
run of duplicate values or nulls, a second column is used as a tiebreaker.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Row
from pyspark.sql.types import IntegralType, StringType

from table_publish.errors import ConfigurationError
from table_publish.targets.connection import Database
from table_publish.targets.dialects import identifier, text_literal

Value = int | str | None

# The approximate number of table bytes to sample, and the maximum number of sampled rows.
_SAMPLE_BYTES = 2**17
_MAX_SAMPLE_ROWS = 20_000

# A boundary need not exist in the table, so strings are truncated to a prefix that needs no escaping.
_SAFE_PREFIX_PATTERN = re.compile(r"[\w .:/-]{0,64}")


def build_slice_predicates(
    database: Database,
    schema: str,
    table: str,
    num_slices: int,
    split_by: str | None,
    where: str = "1 = 1",
) -> list[str]:
    """Build up to `num_slices` disjoint SQL predicates that cover all rows matching `where`.

    Each selects a range of the integer or string column `split_by`, or by default of the column
    with the highest cardinality.
    """
    key_exprs = _split_key_expressions(database, identifier(schema, table))
    if split_by is not None and split_by not in key_exprs:
        raise ConfigurationError(
            f"{schema}.{table} has no integer or text column {split_by!r} to split by"
        )
    sample = (
        _sample_rows(database, schema, table, list(key_exprs), where)
        if key_exprs and num_slices > 1
        else []
    )
    if not sample:
        return [where]

    split_cols = sorted(
        key_exprs,
        key=lambda name: (
            name != split_by,
            -_score_split_column([row[name] for row in sample]),
        ),
    )[:2]
    points = sorted(
        ([row[name] for name in split_cols] for row in sample), key=_nulls_last_sort_key
    )
    upper_bounds = []
    for index in (len(points) * i // num_slices for i in range(1, num_slices)):
        is_tied = index + 1 < len(points) and points[index + 1][0] == points[index][0]
        upper_bounds.append(
            _upper_bound_predicate(
                [key_exprs[name] for name in split_cols], points[index][: 1 + is_tied]
            )
        )

    # Each slice excludes all earlier ones, since the database's collation may sort strings differently.
    predicates, base_filters = [], [where]
    for upper_bound in dict.fromkeys(upper_bounds):
        predicates.append(" AND ".join([*base_filters, upper_bound]))
        base_filters.append(f"NOT {upper_bound}")
    return [*predicates, " AND ".join(base_filters)]


def _split_key_expressions(database: Database, table: str) -> dict[str, str]:
    """Map each integer or string column to the SQL expression used to compare it."""
    key_exprs = {}
    for field in database.read(table).schema:
        quoted_name = identifier(field.name)
        if isinstance(field.dataType, IntegralType):
            key_exprs[field.name] = quoted_name
        elif isinstance(field.dataType, StringType):
            key_exprs[field.name] = database.dialect.as_text.format(value=quoted_name)
    return key_exprs


def _sample_rows(
    database: Database, schema: str, table: str, columns: list[str], where: str
) -> list[Row]:
    """Sample rows, deriving the fraction from the table's size on disk to avoid a row count."""
    dialect = database.dialect
    full_name = identifier(schema, table)
    template_args = {"schema": schema, "table": table, "full_name": full_name}
    literals = {key: text_literal(name) for key, name in template_args.items()}
    fraction = _SAMPLE_BYTES / max(
        database.value(dialect.table_bytes.format(**literals)) or 0, 1
    )
    select_list = ", ".join(map(identifier, columns))
    sample_sql = dialect.sample.format(
        columns=select_list, table=full_name, share=f"{min(fraction, 1):e}"
    )
    limited_sql = f"{sample_sql} AND {where} FETCH FIRST {_MAX_SAMPLE_ROWS} ROWS ONLY"
    return database.read(f"({limited_sql}) t").collect()


def _score_split_column(values: list[Value]) -> float:
    """Score a split column by cardinality, penalizing strings as they are much slower to filter on."""
    return len(set(values)) / (
        50 if any(isinstance(value, str) for value in values) else 1
    )


def _nulls_last_sort_key(point: Sequence[Value]) -> list[tuple]:
    return [(value is None, value) for value in point]


def _upper_bound_predicate(key_exprs: Sequence[str], point: Sequence[Value]) -> str:
    """Build a predicate for rows that sort at or before `point`. It never evaluates to null."""
    key, value = key_exprs[0], point[0]
    tiebreaker = _upper_bound_predicate(key_exprs[1:], point[1:]) if point[1:] else None
    if value is None:
        return f"({key} IS NOT NULL OR {tiebreaker})" if tiebreaker else "(1 = 1)"
    bound = (
        text_literal(_SAFE_PREFIX_PATTERN.match(value)[0])
        if isinstance(value, str)
        else value
    )
    in_range = f"{key} IS NOT NULL AND {key} <= {bound}"
    return (
        f"({in_range} AND ({key} < {bound} OR {tiebreaker}))"
        if tiebreaker
        else f"({in_range})"
    )
