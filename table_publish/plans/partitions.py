"""Report what latest-partition exports would read and miss across a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from table_publish.functions import partition_specs as specs
from table_publish.functions.names import column
from table_publish.operators.skew import lookup


def parse_partition_specs(partitions: DataFrame) -> DataFrame:
    """Explode each partition spec into one row per level, with its key and decoded value."""
    segments = F.posexplode(specs.split_spec("spec")).alias("position", "piece")
    return partitions.select("partition_id", "table_id", segments).select(
        "partition_id",
        "table_id",
        (F.col("position") + 1).alias("level_no"),
        specs.get_segment_key(F.col("piece")).alias("key_name"),
        specs.decode_segment_value(F.col("piece")).alias("key_value"),
    )


def plan_latest_partitions(tables: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return each table's lexicographically greatest valid partition spec and its row filter."""
    spec = F.col("spec")
    valid_spec = F.when(specs.is_well_formed(spec) & ~specs.has_null_value(spec), spec)
    latest = partitions.groupBy("table_id").agg(
        F.count("*").alias("partition_count"), F.max(valid_spec).alias("latest_spec")
    )
    return tables.join(latest, "table_id", "left").select(
        "table_id",
        F.concat_ws(".", "schema_name", "table_name").alias("source_name"),
        F.zeroifnull("partition_count").alias("partition_count"),
        "latest_spec",
        specs.build_partition_filter("latest_spec").alias("row_filter"),
    )


def audit_partition_order(partitions: DataFrame) -> DataFrame:
    """Compare each table's latest partition in lexicographic order with its latest by value."""
    sort_key = F.struct(specs.build_partition_sort_key("spec").alias("rank"), "spec")
    return (
        partitions.filter(~specs.has_null_value(F.col("spec")))
        .select("table_id", "spec", sort_key.alias("by_value"))
        .groupBy("table_id")
        .agg(
            F.max("spec").alias("text_latest"),
            F.max("by_value").spec.alias("value_latest"),
        )
        .selectExpr("*", "text_latest != value_latest AS misordered")
    )


def count_missed_by_nightly_export(
    df: DataFrame, day_col: str, arrival_col: str, amount_col: str
) -> DataFrame:
    """Count the rows in each `day_col` partition that a midnight latest-partition export misses.

    The latest partition day never decreases, so a row is exported either at the first midnight
    after it arrives or not at all. Aggregating by partition day and arrival day is thus enough.
    """
    decimal_type = f"decimal(38,{df.schema[amount_col].dataType.scale})"
    counts = df.groupBy(
        column(day_col).alias("day"),
        column(arrival_col).cast("date").alias("arrival_day"),
    ).agg(
        F.count("*").alias("row_count"),
        F.sum(column(amount_col).cast(decimal_type)).alias("amount"),
    )

    # The unpartitioned window sees only one row per calendar day, regardless of table size.
    nightly_exports = counts.groupBy("arrival_day").agg(F.max("day").alias("greatest"))
    nightly_exports = nightly_exports.dropna(subset="arrival_day").select(
        "arrival_day",
        F.max("greatest").over(Window.orderBy("arrival_day")).alias("exported_day"),
    )
    is_missed_sql = "(day = exported_day) IS NOT TRUE"
    return (
        lookup(counts, nightly_exports, ["arrival_day"], "left")
        .groupBy(F.col("day").alias(day_col))
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr(f"sum(if({is_missed_sql}, 0, row_count)) AS delivered_rows"),
            F.expr(f"sum(if({is_missed_sql}, row_count, 0)) AS missed_rows"),
            F.expr(
                f"zeroifnull(sum(if({is_missed_sql}, amount, NULL))) AS missed_amount"
            ),
        )
    )
