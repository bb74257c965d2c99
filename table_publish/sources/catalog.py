"""Read catalog tables by partition. Partitions are selected from metadata, without a data scan."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from table_publish.errors import PartitionError, ConfigurationError
from table_publish.functions.names import literal, quote
from table_publish.functions.partition_specs import (
    has_null_value,
    parse_spec,
    decode_segment_value,
    split_spec,
)

log = logging.getLogger(__name__)

PartitionOrder = Literal["value", "name"]


def describe_table(
    spark: SparkSession, table: str, partition_clause: str = ""
) -> dict[str, Any]:
    """Fetch catalog metadata for a table, or for the partition in a `PARTITION (...)` clause."""
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {table} {partition_clause} AS JSON").collect()[0][
            0
        ]
    )


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Return a table's partition columns, outermost first. Raise if it is not partitioned."""
    partition_cols = describe_table(spark, table).get("partition_columns")
    if not partition_cols:
        raise PartitionError(f"{table} is not partitioned")
    return partition_cols


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """List a table's partitions as `spec` (the name) and `values` (a struct of typed values)."""
    schema = spark.table(table).schema
    values = [
        decode_segment_value(split_spec("partition")[level])
        .try_cast(schema[name].dataType)
        .alias(name)
        for level, name in enumerate(partition_columns(spark, table))
    ]
    return spark.sql(f"SHOW PARTITIONS {table}").select(
        F.col("partition").alias("spec"), F.struct(*values).alias("values")
    )


def partition_sizes(spark: SparkSession, table: str) -> DataFrame:
    """List a table's partitions with their `row_count`, without reading any data columns."""
    partition_cols = [quote(name) for name in partition_columns(spark, table)]
    counts = (
        spark.table(table).groupBy(*partition_cols).agg(F.count("*").alias("_rows"))
    )
    counts = counts.select(F.struct(*partition_cols).alias("values"), "_rows")
    partitions = list_partitions(spark, table).join(counts, "values", "left")
    return partitions.select("spec", "values", F.zeroifnull("_rows").alias("row_count"))


def get_latest_partition(
    spark: SparkSession, table: str, order: PartitionOrder = "value"
) -> str | None:
    """Return the spec of the latest partition with no null key, or None if there is none.

    With "value" ordering, keys are compared as typed values, so month 12 sorts after month 9. With
    "name" ordering, specs are compared lexicographically, so `mon=9` sorts after `mon=12`.
    """
    if order not in ("value", "name"):
        raise ConfigurationError(
            f"the partition order must be 'value' or 'name', not {order!r}"
        )
    sort_cols = ["values", "spec"] if order == "value" else ["spec"]
    non_null_partitions = list_partitions(spark, table).filter(
        ~has_null_value(F.col("spec"))
    )
    latest = non_null_partitions.orderBy(*map(F.desc, sort_cols)).select("spec").first()
    return latest.spec if latest else None


def filter_by_partition(df: DataFrame, values: Mapping[str, str | None]) -> DataFrame:
    """Filter rows by partition values, given as strings. The filter enables partition pruning."""
    conditions = []
    for name, value in values.items():
        type_name = df.schema[name].dataType.simpleString()
        predicate = (
            "IS NULL" if value is None else f"= cast({literal(value)} AS {type_name})"
        )
        conditions.append(f"{quote(name)} {predicate}")
    return df.filter(" AND ".join(conditions))


def read_partition(spark: SparkSession, table: str, spec: str) -> DataFrame:
    """Read the partition identified by `spec`, or all partitions matching a partial spec."""
    canonical_names = {name.lower(): name for name in partition_columns(spark, table)}
    values = parse_spec(spec)
    if unknown_keys := [key for key in values if key.lower() not in canonical_names]:
        raise PartitionError(f"{table} is not partitioned by {', '.join(unknown_keys)}")
    return filter_by_partition(
        spark.table(table), {canonical_names[k.lower()]: v for k, v in values.items()}
    )


def read_latest_partition(
    spark: SparkSession, table: str, order: PartitionOrder = "value"
) -> DataFrame:
    """Read a table's latest partition without scanning files in other partitions."""
    spec = get_latest_partition(spark, table, order)
    if spec is None:
        raise PartitionError(f"{table} has no partition without a null key")
    log.info("latest partition of %s: %s", table, spec)
    return read_partition(spark, table, spec)
