"""Merge rows into a target by key, instead of replacing the whole table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from table_publish.functions.names import column, quote, resolve_column_name
from table_publish.operators.publish import Match, migrate, prepare_load, publish
from table_publish.operators.skew import lookup
from table_publish.operators.type_mapping import (
    KEEP_TYPES,
    TypeMappingLike,
    conversion_errors,
)
from table_publish.storage import checkpoint, scratch_tables
from table_publish.targets.base import Target
from table_publish.targets.partitioning import PartitionValues

# `key_ranges` splits a batch into at least this many ranges, and reuses a partition only after this
# many batches' worth of keys.
_RANGES_PER_BATCH = 16
_BATCHES_PER_CYCLE = 64

# Maximum rows per file of a staged batch, so that many tasks can read it in parallel.
_ROWS_PER_FILE = 250_000

# Maximum batch size, in rows, for which the bitmap of winning rows is broadcast.
_BROADCAST_BITS = 2**27


def upsert(
    source_df: DataFrame,
    target: Target,
    rejects: Target,
    keys: Sequence[str],
    types: TypeMappingLike = None,
    *,
    back_up: bool = True,
    origin_as: str | None = None,
) -> DataFrame:
    """Update existing keys, insert new keys, and keep all other target rows.

    Identical source rows are deduplicated. Rows with a null in their key, or that share a key with
    a different row, go to `rejects` with a `reject_reason`.

    Args:
        back_up: keep the target's previous rows as its backup. If false, the cost of a merge into a
            partitioned or database target depends only on the data its keys affect.
        origin_as: a column, added to the target if missing, that records whether this merge 'kept',
            'updated' or 'inserted' each row. All rows are then rewritten and backed up.

    Returns the merged keys with their `origin`.
    """
    target.recover()
    if origin_as and target.exists() and origin_as in target.peek().columns:
        source_df = source_df.withColumn(origin_as, F.lit(None).cast("string"))
    prepared_df = prepare_load(source_df, target, types, Match.NAME).drop(
        *filter(None, [origin_as])
    )
    keys = [resolve_column_name(prepared_df, name) for name in keys]
    quoted_keys = [quote(name) for name in keys]
    columns = [quote(name) for name in prepared_df.columns]
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in quoted_keys))
    with conversion_errors():
        variants_df = checkpoint(
            _with_variant_counts(prepared_df.filter(~has_null_key), target, keys)
        )

    null_key_df = (
        prepared_df.filter(has_null_key)
        .distinct()
        .withColumn("reject_reason", F.lit("null_key"))
    )
    conflicts_df = variants_df.filter("_variants > 1").select(
        *columns, F.lit("conflict")
    )
    publish(null_key_df.union(conflicts_df), rejects, KEEP_TYPES)

    valid_df = variants_df.filter("_variants = 1")
    origin = F.expr("if(_is_new, 'inserted', 'updated')")
    if origin_as is None:
        target.replace(
            valid_df.select(*quoted_keys), valid_df.select(*columns), back_up
        )
    else:
        merged_df = valid_df.select(*columns, origin.alias(origin_as))
        if target.exists():
            unmatched_df = lookup(
                target.read(), valid_df.select(*quoted_keys), keys, "anti"
            )
            merged_df = unmatched_df.withColumn(origin_as, F.lit("kept")).unionByName(
                merged_df
            )
        migrate(merged_df, target, KEEP_TYPES)
    return valid_df.select(*quoted_keys, origin.alias("origin"))


def _with_variant_counts(
    df: DataFrame, target: Target, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate, adding `_variants` (distinct rows per key) and `_is_new` (key not in target)."""
    quoted_keys = [quote(name) for name in keys]
    distinct_df = df.distinct()
    keys_df = distinct_df.selectExpr(*quoted_keys, "true AS _in_source")
    if target.exists():
        keys_df = keys_df.union(
            target.read_near(df.select(*quoted_keys)).selectExpr(*quoted_keys, "false")
        )
    key_stats_df = keys_df.groupBy(*quoted_keys).agg(
        F.count_if("_in_source").alias("_variants"),
        F.every("_in_source").alias("_is_new"),
    )
    return lookup(distinct_df, key_stats_df.filter("_variants > 0"), keys)


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find primary key violations: 'null_key', 'conflict' or 'repeat' (exact duplicates)."""
    quoted_keys = [quote(name) for name in keys]
    violation_expr = f"""
        CASE WHEN {" OR ".join(f"{name} IS NULL" for name in quoted_keys)} THEN 'null_key'
             WHEN variant_count > 1 THEN 'conflict'
             WHEN row_count > 1 THEN 'repeat' END
    """
    return (
        df.groupBy(*map(quote, df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(*quoted_keys)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("variant_count"))
        .withColumn("problem", F.expr(violation_expr))
        .dropna(subset="problem")
    )


@dataclass(frozen=True)
class _StagedBatch:
    """A staged batch, numbered by `_row_no`, and the partitions it affects in each table."""

    rows: DataFrame
    size: int
    target_parts: list[PartitionValues] | None
    voided_parts: list[PartitionValues] | None


@dataclass(frozen=True)
class RevisionMerge:
    """Keeps `target` at the latest revision of each key in a change feed with updates and deletes.

    The latest row has the greatest `revision`, then `arrived_at`. If its `is_void` is true, the
    key is deleted from the target, and a tombstone in `voided` stops a late-arriving lower revision
    from restoring it. The key must be non-null and keep its type in the target.
    """

    target: Target
    voided: Target
    key: str
    revision: str
    arrived_at: str
    is_void: str
    types: TypeMappingLike = None

    def apply(self, batch_df: DataFrame) -> DataFrame:
        """Merge one batch. The update to the target is atomic and idempotent.

        Returns each key of the batch with its latest revision and a `change_kind`: 'inserted',
        'updated', 'deleted' or 'none'.
        """
        self.target.recover()
        self.voided.recover()
        with scratch_tables(batch_df.sparkSession, _ROWS_PER_FILE) as store:
            staged_batch = self._offers(batch_df, store)
            decisions_df = checkpoint(self._decide(staged_batch))
            self._merge(staged_batch, decisions_df, store(self._edits(decisions_df)))
        return decisions_df.select(quote(self.key), quote(self.revision), "change_kind")

    def _offers(
        self, batch_df: DataFrame, store: Callable[[DataFrame], DataFrame]
    ) -> _StagedBatch:
        """Stage a batch, observing its row count and partitions on write to avoid extra scans."""
        keys_df = batch_df.select(quote(self.key))
        tables = (self.target, self.voided)
        partition_exprs = [
            ", ".join(t.partition_values(keys_df)) if t.exists() else "" for t in tables
        ]
        partition_aggs = [
            F.expr(f"collect_set(struct({sql}))").alias(sql)
            for sql in set(partition_exprs)
            if sql
        ]
        numbered_df = batch_df.select(
            "*", F.monotonically_increasing_id().alias("_row_no")
        )
        observation = Observation()
        staged_df = store(
            numbered_df.observe(
                observation, F.count("*").alias("size"), *partition_aggs
            )
        )
        metrics = observation.get
        return _StagedBatch(
            staged_df, metrics["size"], *map(metrics.get, partition_exprs)
        )

    def _merge(
        self, staged_batch: _StagedBatch, decisions_df: DataFrame, edits_df: DataFrame
    ) -> None:
        """Apply a staged batch's merge decisions to the tombstone table and the target."""
        key = quote(self.key)

        # Write tombstones first, so that a key is never deleted from the target without one.
        tombstones_df = edits_df.filter("_void_rank IS NOT NULL")
        self.voided.replace(
            tombstones_df.select(key), tombstones_df.select(key, "_void_rank.*")
        )

        upserts_df = _filter_by_row_numbers(
            staged_batch, decisions_df.selectExpr("_row_no AS row_no").dropna()
        )
        changed_keys_df = edits_df.filter("_changes_target").select(key)
        with conversion_errors():
            self.target.replace(
                changed_keys_df,
                prepare_load(upserts_df, self.target, self.types, Match.NAME),
            )

    def _edits(self, decisions_df: DataFrame) -> DataFrame:
        """Reduce a batch's keys to those that `replace` needs, since it reads them several times.

        New keys match no target rows, so one representative per partition is enough.
        """
        key = column(self.key)
        action_columns = ["_changes_target", "_void_rank"]
        partition_exprs = map(
            F.expr, self.target.partition_values(decisions_df.select(key))
        )
        grouping_key = F.when(
            (F.col("change_kind") != "inserted") | key.isNull(), F.struct(key)
        )
        return (
            decisions_df.filter("_changes_target OR _void_rank IS NOT NULL")
            .groupBy(*partition_exprs, grouping_key, *action_columns)
            .agg(F.min(key).alias("_key"))
            .select(F.col("_key").alias(self.key), *action_columns)
        )

    def _decide(self, staged_batch: _StagedBatch) -> DataFrame:
        """Determine the latest revision, `change_kind` and merge action for each key in the batch.

        If the batch has the latest row, a live row sets `_row_no` and a void one `_void_rank`.
        `_changes_target` flags a write or delete in the target. Only keys and ranks are shuffled.
        """
        batch_df = staged_batch.rows
        key = quote(self.key)
        revision = quote(self.revision)
        change_kind_expr = f"""
            CASE WHEN _after.live != _was_live THEN if(_was_live, 'deleted', 'inserted')
                 WHEN _was_live AND _after.rank.{revision} > _before.rank.{revision} THEN 'updated'
                 ELSE 'none' END AS change_kind
        """

        def select_states(
            df: DataFrame, origin: str, live_expr: str, row_no_expr: str = "NULL"
        ) -> DataFrame:
            state = F.struct(
                self._rank(batch_df).alias("rank"),
                F.expr(live_expr).alias("live"),
                F.expr(row_no_expr).cast("bigint").alias("row_no"),
            )
            return df.select(key, F.lit(origin).alias("_origin"), state.alias("_state"))

        states_df = select_states(
            batch_df, "batch", f"{quote(self.is_void)} IS NOT TRUE", "_row_no"
        )
        if self.target.exists():
            existing_df = self.target.read_near(
                batch_df.select(key), staged_batch.target_parts
            )
            states_df = states_df.union(select_states(existing_df, "target", "true"))
        if self.voided.exists():
            existing_df = self.voided.read_near(
                batch_df.select(key), staged_batch.voided_parts
            )
            states_df = states_df.union(select_states(existing_df, "voided", "false"))
        return (
            states_df.groupBy(key)
            .agg(
                F.expr("max(_state) FILTER (WHERE _origin = 'batch') AS _offered"),
                F.expr("max(_state) FILTER (WHERE _origin != 'batch') AS _before"),
                F.expr("bool_or(_origin = 'target') AS _was_live"),
            )
            .filter("_offered IS NOT NULL")
            .withColumn(
                "_wins", F.expr("_before IS NULL OR _offered.rank > _before.rank")
            )
            .withColumn("_after", F.expr("if(_wins, _offered, _before)"))
            .selectExpr(
                key,
                f"_after.rank.{revision}",
                change_kind_expr,
                "if(_wins AND _after.live, _after.row_no, NULL) AS _row_no",
                "if(_wins AND NOT _after.live, _after.rank, NULL) AS _void_rank",
                "if(_after.live, _wins, _was_live) AS _changes_target",
            )
        )

    def _rank(self, batch_df: DataFrame) -> Column:
        """Build the revision sort key in the batch's types, as the target may store strings."""
        names = (self.revision, self.arrived_at)
        return F.struct(
            *(column(n).cast(batch_df.schema[n].dataType).alias(n) for n in names)
        )


def _filter_by_row_numbers(
    staged_batch: _StagedBatch, row_numbers_df: DataFrame
) -> DataFrame:
    """Keep the rows of a staged batch whose `_row_no` matches a `row_no` in `row_numbers_df`.

    The row numbers are packed into a bitmap, one bit per row, so that they can be broadcast. The
    batch is shuffled for a sort-merge join only if even the bitmap is too large to broadcast.
    """
    bitmap_df = row_numbers_df.groupBy(F.expr("row_no div 64 AS _block")).agg(
        F.expr("bit_or(shiftleft(1L, int(row_no % 64))) AS _mask")
    )
    join_strategy = "broadcast" if staged_batch.size <= _BROADCAST_BITS else "merge"
    return (
        staged_batch.rows.withColumn("_block", F.expr("_row_no div 64"))
        .join(bitmap_df.hint(join_strategy), "_block")
        .filter("getbit(_mask, int(_row_no % 64)) = 1")
        .drop("_block", "_mask", "_row_no")
    )


def key_ranges(batch_df: DataFrame, key: str, rows_per_range: int = 2_000_000) -> str:
    """Build a `partition_expression` over ranges of an integer key, sized from a typical batch.

    A range holds about `rows_per_range` rows, or a sixteenth of the batch if that is less. A
    late-arriving row makes a merge rewrite only its range. The width is based on the interquartile
    range, so it is robust to outliers. The partition count is bounded for any key distribution.
    """
    quartiles_expr = F.percentile_approx(column(key), [0.25, 0.75])
    row_count, quartiles = batch_df.agg(F.count("*"), quartiles_expr).first()
    q1, q3 = quartiles or (0, 0)
    num_ranges = max(_RANGES_PER_BATCH, -(-row_count // rows_per_range))
    width = max(2 * (q3 - q1) // num_ranges, 1)
    return f"pmod({quote(key)} div {width}, {num_ranges * _BATCHES_PER_CYCLE})"
