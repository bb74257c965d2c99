"""Keep a target up to date from a stream. Writes are idempotent, so batch replays are safe.

Append targets get a `load_id` column. Use `partition_by="load_id"` for a catalog target, or index
the column in a database table, so that the cost of a micro-batch depends only on its own size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from table_publish.functions.names import column, typed_literal
from table_publish.operators.merge import RevisionMerge
from table_publish.operators.publish import Match, publish
from table_publish.operators.type_mapping import TypeMappingLike
from table_publish.sources.catalog import filter_by_partition
from table_publish.streaming.batches import append_once, for_each_load, with_load_id
from table_publish.targets.base import Target


def append_stream(
    stream: DataFrame,
    target: Target,
    checkpoint_dir: str,
    types: TypeMappingLike = None,
) -> DataStreamWriter:
    """Append every row of the stream exactly once, including late-arriving rows."""

    def load_batch(batch: DataFrame, load_id: str) -> None:
        append_once(batch, target, load_id, types)

    return for_each_load(stream, target, checkpoint_dir, load_batch)


def latest_partition_stream(
    stream: DataFrame,
    target: Target,
    checkpoint_dir: str,
    partition_col: str,
    types: TypeMappingLike = None,
) -> DataStreamWriter:
    """Sync the target with the rows that have the highest `partition_col` value seen so far.

    Rows with that value are appended. A higher value triggers a full refresh, and the previous
    rows become the backup. Rows with a lower, null or empty value are ignored. The target's
    current value is queried only in the first micro-batch after a start.
    """
    data_type = stream.schema[partition_col].dataType
    partition_value = column(partition_col).cast(data_type).alias("value")
    latest_value_cache: list[str] = []

    def load_batch(batch: DataFrame, load_id: str) -> None:
        target.recover()
        candidates = batch.select(partition_value, F.lit(False).alias("is_held"))
        if latest_value_cache:
            cached_value_sql = typed_literal(latest_value_cache.pop(), data_type)
            candidates = candidates.union(
                batch.sparkSession.sql(f"SELECT {cached_value_sql}, true")
            )
        elif target.exists():
            candidates = candidates.union(
                target.peek().select(partition_value, F.lit(True))
            )
        latest = (
            candidates.filter("cast(value AS string) != ''")
            .orderBy(F.desc("value"), F.desc("is_held"))
            .selectExpr("cast(value AS string) AS value", "is_held")
            .first()
        )
        if latest is None:
            if not target.exists():
                append_once(batch.limit(0), target, load_id, types)
            return
        latest_rows = filter_by_partition(batch, {partition_col: latest.value})
        if latest.is_held:
            append_once(latest_rows, target, load_id, types)
        else:
            publish(with_load_id(latest_rows, load_id), target, types, match=Match.NAME)
        latest_value_cache.append(latest.value)

    return for_each_load(stream, target, checkpoint_dir, load_batch)


def merge_stream(
    stream: DataFrame, merge: RevisionMerge, checkpoint_dir: str
) -> DataStreamWriter:
    """Upsert a stream into a keyed target, keeping the highest-ranked revision for each key.

    All state lives in the stored tables, so there is no watermark and late data is never dropped.
    """

    def load_batch(batch: DataFrame, _load_id: str) -> None:
        merge.apply(batch)

    return for_each_load(stream, merge.target, checkpoint_dir, load_batch)
