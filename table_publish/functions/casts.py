"""Type conversions built as Spark SQL expression strings.

SQL strings let a table with hundreds of columns be projected in a single `selectExpr` call. No
expression depends on the session's ANSI mode or time zone: timestamps without a time zone are
always interpreted as UTC, and timezone-aware timestamps are rendered in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from table_publish.functions.column_types import (
    SIZED_TEXT_TYPES,
    get_type_family,
    type_to_ddl,
)
from table_publish.functions.names import literal, quote

# Accepted formats for date and timestamp strings.
ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[ T]\d{2}:\d{2}:\d{2}(\.\d+)?"
_LOCAL_TIMESTAMP_PATTERN = rf"{ISO_DATE}({_TIME_PATTERN}|[ T]\d{{2}}:\d{{2}})?"
_ZONED_TIMESTAMP_PATTERN = rf"{ISO_DATE}{_TIME_PATTERN} ?(Z|[+-]\d{{2}}(:?\d{{2}})?)"

# Leading or trailing ASCII spaces and control characters, allowed around any string value.
_PADDING_PATTERN = r"[\x00-\x20\x7F]*"

_INFINITY = "double('Infinity')"
_INTEGER_TYPES = (ByteType, ShortType, IntegerType, LongType)
_DATETIME_TYPES = (DateType, TimestampNTZType, TimestampType)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Maps each source type family to the target families it can never be converted to.
_UNSUPPORTED_CONVERSIONS = {
    "exact": ("clock", "nested"),
    "floating": ("any_decimal", "clock", "nested"),
    "boolean": ("any_decimal", "clock", "instant", "nested"),
    "text": ("any_decimal", "nested"),
    "binary": (
        "any_decimal",
        "exact",
        "floating",
        "boolean",
        "clock",
        "instant",
        "nested",
    ),
    "clock": ("any_decimal", "boolean", "nested"),
    "instant": ("any_decimal", "boolean", "nested"),
    "interval": ("any_decimal", "floating", "boolean", "clock", "instant", "nested"),
    "nested": ("any_decimal", "exact", "floating", "boolean", "clock", "instant"),
}


def convert(
    expr: str, source: DataType, target: DataType, pattern: str | None = None
) -> str:
    """Build SQL that casts `expr` from `source` to `target`, yielding null on failure.

    Strings being parsed must also match `pattern`, if given. Fractional values are rounded to
    integers using PostgreSQL's rules, and dates and timestamps cast to numbers become epoch
    seconds. Strings are never truncated.
    """
    if type_to_ddl(source) == type_to_ddl(target):
        return expr
    if isinstance(target, StringType):
        return to_text(expr, source)
    if isinstance(target, SIZED_TEXT_TYPES):
        text_expr = to_text(expr, source)
        return f"CASE WHEN length({text_expr}) <= {target.length} THEN {text_expr} END"
    if isinstance(target, BinaryType):
        return f"cast({to_text(expr, source)} AS binary)"
    if isinstance(source, (StringType, *SIZED_TEXT_TYPES)):
        parsed = _parse(expr, target)
        return (
            f"CASE WHEN {_matches_pattern(expr, pattern)} THEN {parsed} END"
            if pattern
            else parsed
        )
    if isinstance(source, _DATETIME_TYPES) and isinstance(target, TimestampType):
        return _ntz_to_timestamp(expr)
    if isinstance(source, _DATETIME_TYPES) and isinstance(target, NumericType):
        expr = epoch_seconds(expr, source)
    elif isinstance(source, TimestampType):
        expr = _to_utc(expr, source)
    elif isinstance(source, FractionalType) and isinstance(target, IntegralType):
        expr = f"round({expr})" if isinstance(source, DecimalType) else f"rint({expr})"
    elif isinstance(source, DoubleType) and isinstance(target, FloatType):
        return _null_on_overflow(f"float({expr})", f"abs({expr}) = {_INFINITY}")
    return f"try_cast({expr} AS {type_to_ddl(target)})"


def can_convert(source: DataType, target: DataType) -> bool:
    """Return whether conversion from `source` to `target` is supported."""
    return get_type_family(target) not in _UNSUPPORTED_CONVERSIONS.get(
        get_type_family(source), ()
    )


def is_unsupported_conversion(source_family: Column, target_family: Column) -> Column:
    """Return a boolean column that flags unsupported conversions between type families."""
    pairs = [
        f"{source}>{target}"
        for source, targets in _UNSUPPORTED_CONVERSIONS.items()
        for target in targets
    ]
    return F.concat(source_family, F.lit(">"), target_family).isin(pairs)


def always_converts(source: DataType, target: DataType) -> bool:
    """Return whether the conversion succeeds for every value, so validation can be skipped."""
    if type_to_ddl(source) == type_to_ddl(target) or isinstance(
        target, (StringType, BinaryType)
    ):
        return True
    if isinstance(source, _INTEGER_TYPES) and isinstance(target, _INTEGER_TYPES):
        return _INTEGER_TYPES.index(type(source)) < _INTEGER_TYPES.index(type(target))
    return isinstance(source, NumericType) and isinstance(
        target, (DoubleType, BooleanType)
    )


def to_text(expr: str, source: DataType) -> str:
    """Cast any type to string: decimals without scientific notation, binary as valid UTF-8."""
    if source == StringType():
        return expr
    text_expr = f"try_cast({_to_utc(expr, source)} AS string)"
    return (
        f"make_valid_utf8({text_expr})"
        if "binary" in source.simpleString()
        else text_expr
    )


def epoch_seconds(expr: str, source: DataType) -> str:
    """Convert a date or timestamp to exact decimal seconds since the Unix epoch."""
    if isinstance(source, TimestampType):
        return f"cast(unix_micros({expr}) * 0.000001 AS decimal(20,6))"
    elapsed = f"cast({expr} AS timestamp_ntz) - {_EPOCH}"
    return f"cast({elapsed} AS decimal(20,6))"


def _to_utc(expr: str, source: DataType, depth: int = 0) -> str:
    """Convert TIMESTAMP values to TIMESTAMP_NTZ in UTC, recursing into nested types."""
    if "TimestampType" not in repr(source):
        return expr
    if isinstance(source, TimestampType):
        return f"({_EPOCH} + unix_micros({expr}) * INTERVAL '0.000001' SECOND)"
    key = f"_key{depth}"
    item = f"_item{depth}"
    next_depth = depth + 1
    if isinstance(source, ArrayType):
        return f"transform({expr}, {item} -> {_to_utc(item, source.elementType, next_depth)})"
    if isinstance(source, MapType):
        key_expr = _to_utc(key, source.keyType, next_depth)
        value_expr = _to_utc(item, source.valueType, next_depth)
        with_utc_keys = f"transform_keys({expr}, ({key}, {item}) -> {key_expr})"
        return f"transform_values({with_utc_keys}, ({key}, {item}) -> {value_expr})"
    fields = (
        f"{literal(field.name)}, {_to_utc(f'({expr}).{quote(field.name)}', field.dataType, next_depth)}"
        for field in source
    )
    return f"CASE WHEN {expr} IS NOT NULL THEN named_struct({', '.join(fields)}) END"


def _ntz_to_timestamp(expr: str) -> str:
    return f"timestamp_seconds({epoch_seconds(expr, TimestampNTZType())})"


def _null_on_overflow(cast_expr: str, source_is_infinite: str) -> str:
    """Yield null on floating-point overflow, where Spark would return infinity."""
    return f"CASE WHEN abs({cast_expr}) != {_INFINITY} OR {source_is_infinite} THEN {cast_expr} END"


def _matches_pattern(expr: str, pattern: str) -> str:
    anchored_pattern = rf"\A{_PADDING_PATTERN}(?:{pattern}){_PADDING_PATTERN}\z"
    return f"{expr} RLIKE {literal(anchored_pattern)}"


def _parse(expr: str, target: DataType) -> str:
    """Parse a string as `target`. Date formats are validated, as Spark would accept even '2024'."""
    parsed = f"try_cast({expr} AS {target.simpleString()})"
    if isinstance(target, (FloatType, DoubleType)):
        return _null_on_overflow(parsed, f"{expr} NOT RLIKE '[0-9]'")
    if not isinstance(target, _DATETIME_TYPES):
        return parsed
    parsed_local = parsed
    if isinstance(target, TimestampType):
        parsed_local = _ntz_to_timestamp(f"try_cast({expr} AS timestamp_ntz)")
    return (
        f"CASE WHEN {_matches_pattern(expr, _LOCAL_TIMESTAMP_PATTERN)} THEN {parsed_local}"
        f" WHEN {_matches_pattern(expr, _ZONED_TIMESTAMP_PATTERN)} THEN {parsed} END"
    )
