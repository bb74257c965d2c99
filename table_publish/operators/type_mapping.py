"""Map source columns to target data types.

A column's type is determined by the first of these rules that applies:

1. a user override, such as `"inn: bigint; opened: timestamp with time zone"`;
2. the type of the matching target column, if the target exists;
3. the default: smallint and int map to int, bigint is unchanged, floats and decimals map to
   double, and everything else, including tinyint, maps to text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StringType, StructType

from table_publish.errors import (
    ConversionError,
    OverrideError,
    SchemaMismatchError,
    ConfigurationError,
)
from table_publish.functions.casts import always_converts, can_convert, convert
from table_publish.functions.column_types import (
    add_length_metadata,
    default_type,
    resolve_override_type,
)
from table_publish.functions.names import literal, quote

# Matches Spark's message for the error that `ColumnMapping.value_or_error` raises in a task.
_CONVERSION_ERROR_PATTERN = re.compile(
    r"\[USER_RAISED_EXCEPTION\] (a value of column .*?) SQLSTATE"
)


def parse_overrides(text: str | None) -> dict[str, str]:
    """Parse `column: type; column: type` into a dict of column name to type name, both lowercased.

    Blank entries are skipped, and the last entry for a column takes precedence.
    """
    overrides = {}
    for entry in filter(str.strip, (text or "").split(";")):
        name, _, type_name = (part.strip().lower() for part in entry.partition(":"))
        if not name or not type_name:
            raise OverrideError(
                f"override {entry.strip()!r} is not of the form 'column: type'"
            )
        overrides[name] = " ".join(type_name.split())
    return overrides


@dataclass(frozen=True)
class ColumnMapping:
    """The type conversion for one column, as Spark SQL expressions over the source columns.

    A value is converted to `target_type` and then stored as `stored_type`. The two differ only
    when an override conflicts with an existing target, which keeps its types.
    """

    name: str
    source_type: DataType
    target_type: DataType
    stored_type: DataType
    rule: Literal["override", "target", "default"]
    pattern: str | None = None

    def __post_init__(self) -> None:
        first_error_cls = (
            OverrideError if self.rule == "override" else SchemaMismatchError
        )
        steps = pairwise([self.source_type, self.target_type, self.stored_type])
        for step, error_cls in zip(steps, [first_error_cls, SchemaMismatchError]):
            if not can_convert(*step):
                source, target = (data_type.simpleString() for data_type in step)
                raise error_cls(
                    f"column {self.name!r} cannot be converted from {source} to {target}"
                )

    @property
    def can_fail(self) -> bool:
        steps = pairwise([self.source_type, self.target_type, self.stored_type])
        return not all(always_converts(*step) for step in steps)

    @property
    def value_or_null(self) -> str:
        expr = convert(
            quote(self.name), self.source_type, self.target_type, self.pattern
        )
        return convert(expr, self.target_type, self.stored_type)

    @property
    def value_or_error(self) -> str:
        if not self.can_fail:
            return self.value_or_null
        name = quote(self.name)
        type_names = dict.fromkeys(
            t.simpleString() for t in (self.target_type, self.stored_type)
        )
        message = literal(
            f"a value of column {name} does not convert to {', then '.join(type_names)}"
        )
        error_expr = f"CASE WHEN {name} IS NOT NULL THEN raise_error({message}) END"
        return f"coalesce({self.value_or_null}, {error_expr})"

    @property
    def fails(self) -> str:
        if not self.can_fail:
            return "false"
        return f"({quote(self.name)} IS NOT NULL AND {self.value_or_null} IS NULL)"


@dataclass(frozen=True)
class TypeMapping:
    """User configuration for mapping source columns to target types.

    Args:
        overrides: `column: type; column: type`. Case and surrounding whitespace are ignored, as
            are entries for columns that are not in the source.
        on_error: whether a value that cannot be converted fails the job or becomes null.
        patterns: per-column regular expressions that string values must match to be converted.
        default: the default rule, a function from source type to target type.
    """

    overrides: str | None = None
    on_error: Literal["fail", "null"] = "fail"
    patterns: Mapping[str, str] = field(default_factory=dict)
    default: Callable[[DataType], DataType] = default_type

    def __post_init__(self) -> None:
        if self.on_error not in ("fail", "null"):
            raise ConfigurationError(
                f"on_error must be 'fail' or 'null', not {self.on_error!r}"
            )

    def plan(
        self, schema: StructType, declared_types: Mapping[str, DataType] | None = None
    ) -> list[ColumnMapping]:
        """Resolve each column's type. `declared_types` maps source columns to the target's types."""
        overrides = parse_overrides(self.overrides)
        patterns = {name.lower(): pattern for name, pattern in self.patterns.items()}
        declared_types, plan = declared_types or {}, []
        for column in schema:
            name, source_type, key = column.name, column.dataType, column.name.lower()
            if key in overrides:
                target_type = resolve_override_type(overrides[key], name, source_type)
                rule = "override"
            elif name in declared_types:
                target_type, rule = declared_types[name], "target"
            else:
                target_type = self.default(source_type)
                rule = "default"
            stored_type = declared_types.get(name, target_type)
            plan.append(
                ColumnMapping(
                    name, source_type, target_type, stored_type, rule, patterns.get(key)
                )
            )
        return plan

    def apply(
        self, df: DataFrame, declared_types: Mapping[str, DataType] | None = None
    ) -> DataFrame:
        """Convert all columns in one projection, preserving their names and order."""
        plan = self.plan(df.schema, declared_types)
        if all(
            mapping.source_type == mapping.target_type == mapping.stored_type
            for mapping in plan
        ):
            return df
        strict = self.on_error == "fail"
        exprs = [
            mapping.value_or_error if strict else mapping.value_or_null
            for mapping in plan
        ]
        select_exprs = [
            f"{expr} AS {quote(name)}" for expr, name in zip(exprs, df.columns)
        ]
        stored_types = {mapping.name: mapping.stored_type for mapping in plan}
        return add_length_metadata(df.selectExpr(*select_exprs), stored_types)


TypeMappingLike = TypeMapping | str | None
"""Accepted forms of a mapping: a `TypeMapping`, an overrides string, or None for the defaults."""

KEEP_TYPES = TypeMapping(default=lambda source_type: source_type)
ALL_TEXT = TypeMapping(default=lambda source_type: StringType())


def to_type_mapping(types: TypeMappingLike) -> TypeMapping:
    """Normalize a `TypeMappingLike` value to a `TypeMapping`."""
    return types if isinstance(types, TypeMapping) else TypeMapping(types)


def map_types(df: DataFrame, types: TypeMappingLike = None) -> DataFrame:
    """Convert `df` to the column types that a new target would be created with."""
    return to_type_mapping(types).apply(df)


@contextmanager
def conversion_errors() -> Iterator[None]:
    """Re-raise a Spark job failure caused by an unconvertible value as a `ConversionError`."""
    try:
        yield
    except Exception as error:
        if match := _CONVERSION_ERROR_PATTERN.search(str(error)):
            raise ConversionError(match[1]) from error
        raise
