"""Target column types: type name resolution, default mappings and DDL generation."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    CharType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
    YearMonthIntervalType,
)

from table_publish.errors import OverrideError
from table_publish.functions.names import column, quote

# PostgreSQL and Spark type names accepted in overrides.
TYPE_ALIASES: dict[DataType, tuple[str, ...]] = {
    ByteType(): ("tinyint", "byte"),
    ShortType(): ("smallint", "int2", "short"),
    IntegerType(): ("integer", "int", "int4"),
    LongType(): ("bigint", "int8", "long"),
    FloatType(): ("real", "float4"),
    DoubleType(): ("double precision", "double", "float", "float8"),
    BooleanType(): ("boolean", "bool"),
    StringType(): ("text", "varchar", "character varying", "string"),
    BinaryType(): ("bytea", "binary"),
    DateType(): ("date",),
    TimestampType(): (
        "timestamp with time zone",
        "timestamptz",
        "timestamp",
        "timestamp_ltz",
    ),
    TimestampNTZType(): ("timestamp without time zone", "timestamp_ntz"),
}

SIZED_TEXT_TYPES = (VarcharType, CharType)

# Without a precision these imply a lossless cast, which requires an integer or decimal source.
_DECIMAL_ALIASES = ("decimal", "numeric", "dec")

# Number of digits in each integer type's maximum value.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}

# Type families, used to determine which conversions are supported.
_TYPE_FAMILIES = {
    "exact": (IntegralType, DecimalType),
    "floating": (FloatType, DoubleType),
    "boolean": (BooleanType,),
    "text": (StringType, *SIZED_TEXT_TYPES),
    "binary": (BinaryType,),
    "clock": (DateType, TimestampNTZType),
    "instant": (TimestampType,),
    "interval": (DayTimeIntervalType, YearMonthIntervalType),
    "nested": (ArrayType, MapType, StructType),
}

_DECIMAL_PATTERN = re.compile(
    r"(?:decimal|numeric|dec) ?\( ?([0-9]+) ?(?:, ?([0-9]+) ?)?\)"
)
_VARCHAR_PATTERN = re.compile(r"(?:varchar|character varying) ?\( ?([1-9][0-9]*) ?\)")
_CHAR_PATTERN = re.compile(r"(?:char|character) ?\( ?([1-9][0-9]*) ?\)")
_MAX_PRECISION = 38

# DataFrames represent varchar(n) and char(n) as strings, so the type is kept in column metadata:
# under the first key for tables to be created, and under Spark's own key for existing tables.
_DECLARED_TYPE_KEY = "declared_type"
_STORED_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"


def resolve_override_type(
    type_name: str, column_name: str, source: DataType
) -> DataType:
    """Resolve a source column's lowercase override type name to a Spark data type."""
    if type_name in _DECIMAL_ALIASES:
        if get_type_family(source) != "exact":
            raise OverrideError(
                f"give {type_name} a precision and scale for {column_name!r}"
            )
        return _as_decimal(source)
    for data_type, aliases in TYPE_ALIASES.items():
        if type_name in aliases:
            return data_type
    if sized_type := _parse_sized_text_type(type_name):
        return sized_type
    if decimal_match := _DECIMAL_PATTERN.fullmatch(type_name):
        precision = int(decimal_match[1])
        scale = int(decimal_match[2] or 0)
        if max(scale, 1) <= precision <= _MAX_PRECISION:
            return DecimalType(precision, scale)
    raise OverrideError(f"unknown type {type_name!r} for column {column_name!r}")


def is_supported_type_name(type_name: Column) -> Column:
    """Return a boolean column that flags the lowercase type names valid in an override."""
    normalized = F.regexp_replace(type_name, r"\s+", " ")
    precision, scale = (
        F.regexp_extract(normalized, rf"\A{_DECIMAL_PATTERN.pattern}\z", n)
        for n in (1, 2)
    )
    min_precision = F.greatest(scale.try_cast("double"), F.lit(1))
    return (
        normalized.isin(
            *_DECIMAL_ALIASES,
            *(alias for aliases in TYPE_ALIASES.values() for alias in aliases),
        )
        | normalized.rlike(
            rf"\A(?:{_VARCHAR_PATTERN.pattern}|{_CHAR_PATTERN.pattern})\z"
        )
        | F.zeroifnull(precision.try_cast("double")).between(
            min_precision, _MAX_PRECISION
        )
    )


def get_type_family(data_type: DataType) -> str | None:
    """Return a data type's family name, or None if it belongs to no family."""
    return next(
        (
            name
            for name, types in _TYPE_FAMILIES.items()
            if isinstance(data_type, types)
        ),
        None,
    )


def get_type_family_by_name(
    type_name: Column | str, is_override: bool = False
) -> Column:
    """Map type names to families. A decimal override without a precision maps to 'any_decimal'."""
    normalized = F.regexp_replace(F.lower(type_name), r"\s+", " ")
    base_name = F.regexp_replace(normalized, r" ?\([0-9, ]*\)| ?<.*", "")
    family = F.when(
        F.lit(is_override) & normalized.isin(*_DECIMAL_ALIASES), "any_decimal"
    )
    family = family.when(base_name.isin(*_DECIMAL_ALIASES), "exact")
    family = family.when(base_name.isin("char", "character"), "text")
    family = family.when(base_name.isin("array", "map", "struct"), "nested")
    family = family.when(base_name.startswith("interval"), "interval")
    for data_type, aliases in TYPE_ALIASES.items():
        family = family.when(base_name.isin(*aliases), get_type_family(data_type))
    return family


def widen_type(existing: DataType, incoming: DataType) -> DataType:
    """Widen `existing` to fit `incoming`, or return it unchanged if their type families differ."""
    if get_type_family(existing) != get_type_family(incoming):
        return existing
    if isinstance(existing, IntegralType) and isinstance(incoming, IntegralType):
        return max(existing, incoming, key=_INTEGER_DIGITS.get)
    if get_type_family(existing) == "exact":
        decimals = _as_decimal(existing), _as_decimal(incoming)
        scale = max(decimal.scale for decimal in decimals)
        integer_digits = max(decimal.precision - decimal.scale for decimal in decimals)
        return DecimalType(min(integer_digits + scale, _MAX_PRECISION), scale)
    if isinstance(existing, VarcharType) and isinstance(incoming, SIZED_TEXT_TYPES):
        return VarcharType(max(existing.length, incoming.length))
    return incoming if isinstance(incoming, DoubleType) else existing


def default_type(source: DataType) -> DataType:
    """Return the type used in a new target for a column that has no override."""
    if isinstance(source, (ShortType, IntegerType)):
        return IntegerType()
    if isinstance(source, LongType):
        return source
    return DoubleType() if isinstance(source, FractionalType) else StringType()


def stored_type(field: StructField) -> DataType:
    """Return the type of an existing table's column, including any char/varchar length."""
    return (
        _parse_sized_text_type(field.metadata.get(_STORED_TYPE_KEY, ""))
        or field.dataType
    )


def add_length_metadata(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Record char/varchar entries of `types` as column metadata so a new table can declare them."""
    metadata = {
        name: {_DECLARED_TYPE_KEY: data_type.simpleString()}
        for name, data_type in types.items()
        if isinstance(data_type, SIZED_TEXT_TYPES)
    }
    if not metadata:
        return df
    return df.select(
        [column(name).alias(name, metadata=metadata.get(name)) for name in types]
    )


def column_definition(field: StructField) -> str:
    """Return a column's DDL definition for a new table: its quoted name and declared type."""
    return f"{quote(field.name)} {field.metadata.get(_DECLARED_TYPE_KEY, type_to_ddl(field.dataType))}"


def build_column_types_ddl(schema: StructType) -> str:
    """Build DDL definitions for all columns except plain strings. The result may be empty."""
    return ", ".join(
        column_definition(field)
        for field in schema
        if _DECLARED_TYPE_KEY in field.metadata
        or not isinstance(field.dataType, StringType)
    )


def type_to_ddl(data_type: DataType) -> str:
    """Format a type like `simpleString`, but with nested field names quoted."""
    if isinstance(data_type, StructType):
        return f"struct<{','.join(f'{quote(f.name)}:{type_to_ddl(f.dataType)}' for f in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{type_to_ddl(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return (
            f"map<{type_to_ddl(data_type.keyType)},{type_to_ddl(data_type.valueType)}>"
        )
    return data_type.simpleString()


def _as_decimal(data_type: DataType) -> DecimalType:
    return (
        data_type
        if isinstance(data_type, DecimalType)
        else DecimalType(_INTEGER_DIGITS[data_type], 0)
    )


def _parse_sized_text_type(type_name: str) -> DataType | None:
    if varchar_match := _VARCHAR_PATTERN.fullmatch(type_name):
        return VarcharType(int(varchar_match[1]))
    if char_match := _CHAR_PATTERN.fullmatch(type_name):
        return CharType(int(char_match[1]))
    return None
