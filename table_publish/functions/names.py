"""Identifier quoting and literal escaping for Spark SQL."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField


def quote(*parts: str) -> str:
    """Quote each part of an identifier so that dots, spaces and keywords are treated literally."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def column(name: str) -> Column:
    """Reference a top-level column by its literal name."""
    return F.col(quote(name))


def resolve_column_name(df: DataFrame, name: str) -> str:
    """Return `name` with the casing used in `df`. Unlike Spark, a database is case-sensitive."""
    return next(
        (col_name for col_name in df.columns if col_name.lower() == name.lower()), name
    )


def literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def typed_literal(text: str | None, data_type: DataType) -> str:
    """Build a Spark SQL literal of type `data_type` from a string, or a typed null from None."""
    return f"cast({'NULL' if text is None else literal(text)} AS {data_type.simpleString()})"


def is_among(field: StructField, values: Collection[str | None]) -> str:
    """Build an IN predicate on `field` for `values`, given as strings. None matches null."""
    in_list = ", ".join(
        typed_literal(value, field.dataType) for value in values if value is not None
    )
    predicates = [f"{quote(field.name)} IN ({in_list})"] if in_list else []
    predicates += [f"{quote(field.name)} IS NULL"] if None in values else []
    return f"({' OR '.join(predicates) or 'false'})"
