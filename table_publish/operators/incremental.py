"""Incremental loads into a target that retains history. Cost scales with the increment's size.

Partition a catalog target (`partition_by`), or index a database table, on the column that selects
the rows to replace.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from table_publish.errors import PartitionError
from table_publish.functions.names import (
    column,
    is_among,
    quote,
    resolve_column_name,
    typed_literal,
)
from table_publish.functions.partition_specs import parse_spec
from table_publish.operators.compare import fingerprint
from table_publish.operators.publish import Match, prepare_load
from table_publish.operators.type_mapping import (
    KEEP_TYPES,
    TypeMappingLike,
    to_type_mapping,
    conversion_errors,
)
from table_publish.sources.catalog import (
    get_latest_partition,
    list_partitions,
    partition_columns,
)
from table_publish.targets.base import Role, Target

log = logging.getLogger(__name__)

LOAD_NO = "load_no"


def replace_values(
    source_df: DataFrame,
    target: Target,
    column_name: str,
    values: Sequence[str | None],
    types: TypeMappingLike = None,
) -> None:
    """Atomically replace the target's rows with the source's where `column_name` is in `values`.

    The values are strings, or None for null. Columns are matched by name.
    """
    literals = [
        typed_literal(value, source_df.schema[column_name].dataType) for value in values
    ]
    if not literals:
        return
    filtered_df = source_df.filter(is_among(source_df.schema[column_name], values))
    prepared_df = prepare_load(filtered_df, target, types, Match.NAME)
    [key_field] = [
        field
        for field in prepared_df.schema
        if field.name.lower() == column_name.lower()
    ]
    keys_df = source_df.sparkSession.sql(
        f"VALUES ({'), ('.join(literals)}) AS keys({quote(key_field.name)})"
    )
    keys_df = to_type_mapping(types).apply(
        keys_df, {key_field.name: key_field.dataType}
    )
    with conversion_errors():
        target.replace(keys_df, prepared_df)


def replace_latest_partition(
    spark: SparkSession, table: str, target: Target, types: TypeMappingLike = None
) -> str | None:
    """Reload the source's latest partition into the target, and return its value."""
    partition_column = _get_single_partition_column(spark, table)
    spec = get_latest_partition(spark, table)
    if spec is None:
        return None
    [value] = parse_spec(spec).values()
    replace_values(spark.table(table), target, partition_column, [value], types)
    return value


def backfill_partitions(
    spark: SparkSession, table: str, target: Target, types: TypeMappingLike = None
) -> list[str]:
    """Load the source partitions that have no rows in the target, and return their values."""
    partition_column = _get_single_partition_column(spark, table)
    partitions_df = (
        list_partitions(spark, table).select("values.*").toDF("value").dropna()
    )
    target.recover()
    if target.exists():
        target_value = (
            F.col("value")
            .try_cast(partitions_df.schema["value"].dataType)
            .alias("value")
        )
        partitions_df = partitions_df.join(
            target.distinct_values(partition_column).select(target_value),
            "value",
            "anti",
        )
    missing_values = sorted(
        value
        for (value,) in partitions_df.selectExpr("cast(value AS string)").collect()
    )
    log.info("%s lacks %d partitions of %s", target.name(), len(missing_values), table)
    replace_values(spark.table(table), target, partition_column, missing_values, types)
    return missing_values


def resync_partitions(
    spark: SparkSession,
    table: str,
    target: Target,
    types: TypeMappingLike = None,
    keep_dropped: bool = False,
) -> list[str | None]:
    """Replace the partitions that differ between source and target, and return their values.

    This detects restated history without a change log. Both sides are scanned to compute checksums,
    but only the partitions that differ are written. Null and empty are ordinary partition values.
    Partitions with no source rows are deleted from the target, unless `keep_dropped` is set.
    """
    prepared_df = prepare_load(spark.table(table), target, types, Match.NAME)
    partition_column = resolve_column_name(
        prepared_df, _get_single_partition_column(spark, table)
    )
    checksums_df = fingerprint(prepared_df, [partition_column]).withColumn(
        "_in_source", F.lit(True)
    )
    if target.exists():
        checksums_df = checksums_df.union(
            fingerprint(target.read(), [partition_column]).select("*", F.lit(False))
        )
    comparison_df = checksums_df.groupBy(
        column(partition_column).cast("string").alias("value")
    ).agg(
        F.expr("count(*) = 2 AND count(DISTINCT row_count, checksum) = 1 AS agrees"),
        F.bool_or("_in_source").alias("in_source"),
    )
    mismatched_df = comparison_df.filter(
        ~F.col("agrees") & (F.col("in_source") | (not keep_dropped))
    )
    with conversion_errors():
        values = [row.value for row in mismatched_df.collect()]
    changed_values = sorted(values, key=lambda value: (value is None, value))
    log.info(
        "%s differs from %s in %d partitions", target.name(), table, len(changed_values)
    )
    replace_values(prepared_df, target, partition_column, changed_values, KEEP_TYPES)
    return changed_values


def append_new_rows(
    source_df: DataFrame,
    target: Target,
    watermark_table: Target,
    arrived_at: str,
    types: TypeMappingLike = None,
) -> int:
    """Append the rows whose `arrived_at` is past the high watermark, tagged with `load_no`.

    `watermark_table` has one row with the last load's number and maximum `arrived_at`. Its next
    row is staged first, which fixes the load's upper bound, and published last. A run interrupted
    in between is retried under the same load number and replaces any rows it had appended.

    Returns this load's number, starting at 1.
    """
    arrival_col = column(arrived_at)
    watermark_col = F.col("high_water").cast(source_df.schema[arrived_at].dataType)
    load_no, next_watermark = 1, F.max(arrival_col)
    watermark_table.recover()
    if watermark_table.exists():
        last_load = (
            watermark_table.peek()
            .select(LOAD_NO, watermark_col.cast("string").alias("mark"))
            .first()
        )
        load_no = last_load[LOAD_NO] + 1
        if last_load.mark is not None:
            last_watermark = watermark_table.peek().select(watermark_col).scalar()
            source_df = source_df.filter(arrival_col > last_watermark)
            next_watermark = F.coalesce(next_watermark, last_watermark)

    load_no_col = F.lit(load_no).alias(LOAD_NO)
    watermark_table.stage(
        source_df.agg(load_no_col, next_watermark.alias("high_water")), balance=False
    )
    new_rows_df = source_df.filter(
        arrival_col <= watermark_table.read(Role.STAGING).select(watermark_col).scalar()
    )
    replace_values(
        new_rows_df.select("*", load_no_col), target, LOAD_NO, [str(load_no)], types
    )
    watermark_table.publish_staging()
    watermark_table.drop_staging()
    return load_no


def _get_single_partition_column(spark: SparkSession, table: str) -> str:
    names = partition_columns(spark, table)
    if len(names) > 1:
        raise PartitionError(
            f"{table} must have one partition column, not {', '.join(names)}"
        )
    return names[0]
