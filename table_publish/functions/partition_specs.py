"""Hive-style partition specs: `k1=v1/k2=v2`, with special characters escaped as %XX."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

from table_publish.errors import PartitionError

# Placeholder the catalog uses for null and empty partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"


def parse_spec(spec: str) -> dict[str, str | None]:
    """Parse a partition spec into a dict of keys and decoded values."""
    values: dict[str, str | None] = {}
    for segment in spec.split("/"):
        key, separator, value = segment.partition("=")
        if not separator or key in values:
            raise PartitionError(
                f"{spec!r} is not a partition name of the form k1=v1/k2=v2"
            )
        values[key] = (
            None if value == NULL_PARTITION else unquote(value, encoding="latin-1")
        )
    return values


def split_spec(spec: Column | str) -> Column:
    """Split a partition spec into its `key=value` segments."""
    return F.split(spec, "/")


def get_segment_key(segment: Column) -> Column:
    """Return the text before the first '=', or the whole segment if there is none."""
    return F.substring_index(segment, "=", 1)


def get_raw_segment_value(segment: Column) -> Column:
    """Return the undecoded text after the first '=', or null if there is none."""
    return F.get(F.split(segment, "=", 2), 1)


def decode_segment_value(segment: Column) -> Column:
    """Return a segment's decoded value, or null for the null partition."""
    raw_value = get_raw_segment_value(segment)
    return F.when(raw_value != NULL_PARTITION, unescape(raw_value))


def unescape(text: Column) -> Column:
    """Decode %XX escapes in a single pass, leaving '+' and any other '%' unchanged."""

    def decode_leading_escape(chunk: Column) -> Column:
        character = F.char(F.conv(F.substring(chunk, 2, 2), 16, 10).cast("int"))
        decoded = F.concat(character, F.substr(chunk, F.lit(4)))
        return F.when(chunk.rlike(rf"\A{_ESCAPE_PATTERN}"), decoded).otherwise(chunk)

    chunks = F.transform(F.split(text, f"(?={_ESCAPE_PATTERN})"), decode_leading_escape)
    return F.when(text.contains("%"), F.array_join(chunks, "")).otherwise(text)


def has_null_value(spec: Column) -> Column:
    """Check whether a partition spec contains the null partition placeholder."""
    return spec.contains(NULL_PARTITION)


def is_well_formed(spec: Column) -> Column:
    """Check whether every segment of a partition spec contains an '='."""
    return ~spec.rlike(r"(\A|/)[^/=]*+(/|\z)")


def build_partition_filter(spec: Column | str) -> Column:
    """Build the SQL predicate that selects a partition: `k1='v1' AND k2='v2'`."""

    def build_predicate(segment: Column) -> Column:
        value = F.replace(
            unescape(get_raw_segment_value(segment)), F.lit("'"), F.lit("''")
        )
        return F.concat(get_segment_key(segment), F.lit("='"), value, F.lit("'"))

    return F.array_join(F.transform(split_spec(spec), build_predicate), " AND ")


def build_partition_sort_key(spec: Column | str) -> Column:
    """Build a sort key that orders numeric values numerically and before all other values."""

    def to_sort_key(value: Column) -> Column:
        is_number = value.rlike(r"\A[0-9]{1,18}\z")
        sort_text = F.when(is_number, F.lpad(value, 18, "0")).otherwise(value)
        return F.struct((~is_number).alias("is_text"), sort_text.alias("text"))

    values = F.transform(
        split_spec(spec),
        lambda segment: F.coalesce(get_raw_segment_value(segment), segment),
    )
    return F.transform(values, to_sort_key)
