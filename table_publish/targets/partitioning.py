"""Partitioning schemes for catalog tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from table_publish.errors import PartitionError
from table_publish.functions.names import column, is_among, quote
from table_publish.functions.partition_specs import NULL_PARTITION

# A partition's values as strings, one per partition key.
PartitionValues = tuple[str | None, ...]

# The column that holds the value of a partition expression.
PARTITION_COLUMN = "publish_part"

# Strings of up to 64 bytes are used as partition values as is. Digests are longer, so cannot collide.
_MAX_UNHASHED_BYTES = 64
_MAX_FOLDER_NAME_BYTES = 255

# Characters that are percent-encoded (%XX) in folder names, taking three bytes each.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""


@dataclass(frozen=True)
class Partitioning:
    """A table's partition columns, if any. If set, `expression` computes the only such column."""

    keys: tuple[str, ...] = ()
    expression: str | None = None

    def arrange(self, df: DataFrame) -> DataFrame:
        """Project `df` to the stored table's column layout, with the partition columns last."""
        if self.expression:
            return df.selectExpr("*", *self._values())
        if not self.keys:
            return df
        partition_cols = [key.lower() for key in self.keys]
        data_cols = [name for name in df.columns if name.lower() not in partition_cols]
        return df.selectExpr(*map(quote, [*data_cols, *self.keys]))

    def checked(self, df: DataFrame) -> DataFrame:
        """Add checks that fail the load, naming the column, if a value is invalid as a folder name."""
        partition_cols = () if self.expression else [key.lower() for key in self.keys]
        for field in df.schema:
            if field.name.lower() in partition_cols and isinstance(
                field.dataType, StringType
            ):
                value = column(field.name)
                escaped_bytes = F.octet_length(value) + 2 * F.regexp_count(
                    value, F.lit(_ESCAPED_CHARS_PATTERN)
                )
                is_invalid = value.contains("\0") | (
                    escaped_bytes >= _MAX_FOLDER_NAME_BYTES - len(field.name.encode())
                )
                error = F.raise_error(
                    f"a value of column {quote(field.name)} cannot name a folder"
                )
                df = df.withColumn(
                    field.name, F.when(is_invalid, error).otherwise(value)
                )
        return df

    def is_by(self, columns: Collection[str]) -> bool:
        """Return whether the table is partitioned by exactly these columns."""
        if self.expression:
            return all(self.expression in (name, quote(name)) for name in columns)
        return {name.lower() for name in columns} == {key.lower() for key in self.keys}

    def values_of(self, keys_df: DataFrame) -> tuple[str, ...]:
        """Return SQL expressions for `PartitionValues`, or `()` if `keys_df` cannot resolve them."""
        if not self.keys:
            return ()
        try:
            keys_df.selectExpr(*self._values())
        except AnalysisException:
            return ()
        return tuple(self._values())

    def parts_of(
        self, keys_df: DataFrame, partitions: Collection[PartitionValues] | None = None
    ) -> set[PartitionValues] | None:
        """Return the partitions that `keys_df` maps to, or None if its columns do not determine them.

        Pass already collected values as `partitions` to avoid scanning `keys_df`.
        """
        if not (partition_exprs := self.values_of(keys_df)):
            return None
        if partitions is None:
            partitions_df = keys_df.selectExpr(*partition_exprs)
            partitions = (
                partitions_df.collect()
                if keys_df.isLocal()
                else partitions_df.distinct().collect()
            )
        if any("" in tuple(partition) for partition in partitions):
            raise PartitionError(
                "a partition column holds empty text as null, so that is no key"
            )
        return set(map(tuple, partitions))

    def only(self, df: DataFrame, partitions: Collection[PartitionValues]) -> DataFrame:
        """Filter `df` to the given partitions with a predicate that allows partition pruning."""
        partition_schema = df.select(*map(column, self.keys)).schema
        values_by_prefix: dict[PartitionValues, list[str | None]] = {}
        for partition in partitions:
            values_by_prefix.setdefault(partition[:-1], []).append(partition[-1])
        predicates = [
            " AND ".join(
                map(
                    is_among,
                    partition_schema,
                    [*([value] for value in prefix), leaf_values],
                )
            )
            for prefix, leaf_values in values_by_prefix.items()
        ]
        return df.filter(" OR ".join(predicates) or "false")

    def _values(self) -> list[str]:
        if not self.expression:
            return [f"cast({quote(key)} AS string)" for key in self.keys]
        text_expr = f"cast({self.expression} AS string)"
        has_valid_length = (
            f"octet_length({text_expr}) BETWEEN 1 AND {_MAX_UNHASHED_BYTES}"
        )
        is_safe = f"{has_valid_length} AND instr({text_expr}, chr(0)) = 0 AND {text_expr} != '{NULL_PARTITION}'"
        return [
            f"if({is_safe}, {text_expr}, 'x' || sha2({text_expr}, 256)) AS {PARTITION_COLUMN}"
        ]


def is_digest_sql(partition_expr: str) -> str:
    """Build a SQL predicate that checks whether a partition expression's value was hashed."""
    return f"octet_length({partition_expr}) > {_MAX_UNHASHED_BYTES}"
