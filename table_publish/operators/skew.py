"""Joins and running aggregates that stay parallel on skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from table_publish.functions.names import quote
from table_publish.storage import checkpoint

_PRECEDING = (Window.unboundedPreceding, -1)

# Keys are hashed into `_BUCKETS` buckets. A key is hot if its bucket exceeds the mean bucket size
# by more than `_HOT_ROWS` rows.
_BUCKETS = 1024
_HOT_ROWS = 100_000

# Number of hash slots in `with_may_match`, which caps its broadcast size for any input.
_MATCH_SLOTS = 2**20

# Maps each output column to its aggregate function and input column.
_AggregateSpecs = Mapping[str, tuple[Callable[[str], Column], str]]


def lookup(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. An aggregation on the join keys, before or after
    the join, breaks that. Adding the hash of the keys as an extra join key leaves the result
    unchanged but gives the join its own shuffles.
    """
    key_hash = F.hash(*map(quote, keys))
    left_df, right_df = (df.withColumn("_key_hash", key_hash) for df in (rows, other))
    joined_df = left_df.join(right_df, [*keys, "_key_hash"], how)
    left_cols = {*rows.columns, "_key_hash"}
    added_cols = [name for name in joined_df.columns if name not in left_cols]
    return joined_df.selectExpr(*map(quote, rows.columns + added_cols))


def shuffled_lookup(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `lookup`, but force a sort-merge join to avoid broadcasting through the driver.

    Spark estimates the size of stored data from its files, where millions of ids can look small
    enough to broadcast.
    """
    return lookup(rows, other.hint("merge"), keys, how)


def sparse_lookup(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join like `lookup`, optimized for few matches. Rows that cannot match skip the shuffle.

    Both sides are read twice.
    """
    flagged_df = with_may_match(rows, other, keys)
    joined_df = lookup(flagged_df.filter("_may_match"), other, keys, "left")
    unmatched_df = flagged_df.filter("NOT _may_match")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True).drop(
        "_may_match"
    )


def with_may_match(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `_may_match` without shuffling `rows`. It is false only for keys missing from `other`.

    The keys must have the same types on both sides. Only the ids of the hash slots occupied by
    `other` are broadcast. If most slots are occupied, the filter is not worth its cost and every
    row is flagged as a possible match.
    """
    slot = F.pmod(F.xxhash64(*map(quote, keys)), _MATCH_SLOTS)
    occupied_slots = checkpoint(other.select(slot.alias("_slot")).distinct())
    if occupied_slots.count() > _MATCH_SLOTS // 2:
        return rows.withColumn("_may_match", F.lit(True))
    joined_df = rows.join(F.broadcast(occupied_slots), slot == F.col("_slot"), "left")
    return joined_df.withColumn("_may_match", F.isnotnull("_slot")).drop("_slot")


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has too many rows for one task. Only bucket counts are shuffled."""
    bucket_counts = rows.groupBy(F.pmod(F.hash(*map(quote, keys)), _BUCKETS)).count()
    return bucket_counts.selectExpr(
        f"(max(count) - sum(count) / {_BUCKETS} > {_HOT_ROWS}) IS TRUE"
    ).first()[0]


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima per key, excluding the current row.

    `sums` and `maxima` map each output column to its input column. The first row of a key gets 0
    for a sum and null for a maximum. `order` must be unique within a key.

    A plain window would process all rows of a key in one task. Instead, the rows are range
    partitioned into evenly sized blocks. Each block is scanned independently, and keys that span
    blocks are combined with their aggregates from the preceding blocks.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_specs = {name: (F.sum, input_col) for name, input_col in sums.items()}
    agg_specs |= {name: (F.max, input_col) for name, input_col in maxima.items()}
    keys, order = [quote(name) for name in keys], [quote(name) for name in order]

    # Range bounds are sampled, so checkpoint the blocks to keep them identical across both reads.
    blocks = rows.repartitionByRange(*keys, *order).withColumn(
        "_block", F.spark_partition_id()
    )
    blocks = checkpoint(blocks)

    window = (
        Window.partitionBy("_block", *keys).orderBy(*order).rowsBetween(*_PRECEDING)
    )
    running_cols = []
    for name, (agg_func, input_col) in agg_specs.items():
        local_agg = agg_func(quote(input_col)).over(window)
        offset = F.col("_carried")[name]
        if name in sums:
            running_cols.append(
                (F.zeroifnull(local_agg) + F.zeroifnull(offset)).alias(name)
            )
        else:
            running_cols.append(F.greatest(local_agg, offset).alias(name))

    # Only a block's first key can start in an earlier block, so this has at most one row per block.
    offsets = F.broadcast(_compute_block_offsets(blocks, keys, agg_specs))
    joined_df = blocks.join(
        offsets, F.struct("_block", *keys) == F.col("_place"), "left"
    )
    return joined_df.select(*map(quote, rows.columns), *running_cols)


def _compute_block_offsets(
    blocks: DataFrame, keys: Sequence[str], agg_specs: _AggregateSpecs
) -> DataFrame:
    """Return the aggregates over preceding blocks (`_carried`) for each (block, keys) `_place`.

    Only keys that started in an earlier block are included.
    """
    window = Window.partitionBy(*keys).orderBy("_block").rowsBetween(*_PRECEDING)
    block_aggs = [
        agg_func(quote(col)).alias(name) for name, (agg_func, col) in agg_specs.items()
    ]
    offset_cols = [
        agg_func(name).over(window).alias(name)
        for name, (agg_func, _) in agg_specs.items()
    ]
    return (
        blocks.groupBy("_block", *keys)
        .agg(*block_aggs)
        .select(
            F.struct("_block", *keys).alias("_place"),
            F.struct(*offset_cols).alias("_carried"),
            F.count("*").over(window).alias("_earlier_blocks"),
        )
        .filter("_earlier_blocks > 0")
    )
