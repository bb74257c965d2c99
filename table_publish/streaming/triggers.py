"""Request a latest-partition export whenever a table gets a new maximum partition spec."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from table_publish.functions.partition_specs import has_null_value
from table_publish.operators.skew import lookup, with_preceding
from table_publish.operators.type_mapping import KEEP_TYPES
from table_publish.storage import checkpoint
from table_publish.streaming.batches import append_once, for_each_load
from table_publish.targets.base import Target


def find_triggers(
    partitions_df: DataFrame, max_specs_df: DataFrame | None = None
) -> DataFrame:
    """Return the partitions whose spec is greater than every earlier spec of the same table.

    `max_specs_df` holds each table's maximum `spec` prior to these partitions. The result includes
    the maximum that each partition supersedes as `previous_spec`.
    """
    valid_df = partitions_df.filter(~has_null_value(F.col("spec")))
    running_max_df = with_preceding(
        valid_df.select("partition_id", "table_id", "spec", "created_at"),
        keys=["table_id"],
        order=["created_at", "partition_id"],
        maxima={"previous_spec": "spec"},
    )
    if max_specs_df is not None:
        previous_max_df = max_specs_df.selectExpr("table_id", "spec AS spec_before")
        running_max_df = (
            lookup(running_max_df, previous_max_df, ["table_id"], "left")
            .withColumn("previous_spec", F.greatest("previous_spec", "spec_before"))
            .drop("spec_before")
        )
    return running_max_df.filter("previous_spec IS NULL OR spec > previous_spec")


def trigger_stream(
    partitions_df: DataFrame,
    requests_target: Target,
    state_target: Target,
    progress_dir: str,
) -> DataStreamWriter:
    """Append triggers from a stream of registered partitions to `requests_target` exactly once.

    `state_target` stores each table's maximum spec and is updated last, so retries are idempotent.
    A batch replayed before that update finds the same triggers and overwrites its earlier output.
    After the update it finds none and writes nothing. If `state_target` is range-partitioned by
    `table_id`, a batch reads and rewrites only the affected partitions.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        state_target.recover()
        max_specs_df = (
            state_target.read_near(batch_df.select("table_id"))
            if state_target.exists()
            else None
        )
        triggers_df = checkpoint(find_triggers(batch_df, max_specs_df))
        if state_target.exists() and triggers_df.isEmpty():
            return
        append_once(triggers_df, requests_target, load_id, KEEP_TYPES)
        new_max_specs_df = triggers_df.groupBy("table_id").agg(
            F.max("spec").alias("spec")
        )
        state_target.replace(new_max_specs_df.select("table_id"), new_max_specs_df)

    return for_each_load(partitions_df, requests_target, progress_dir, process_batch)
