"""Stream incoming files and load each micro-batch into a target."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from table_publish.functions.names import literal
from table_publish.operators.incremental import replace_values
from table_publish.operators.type_mapping import TypeMappingLike
from table_publish.targets.base import Target

LOAD_ID = "load_id"


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, max_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from `folder`, oldest first. `max_bytes` limits the micro-batch size."""
    reader = spark.readStream.schema(schema)
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(folder)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def for_each_load(
    stream: DataFrame,
    target: Target,
    checkpoint_dir: str,
    load_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Call `load_batch` with each micro-batch and a load ID that is stable across replays.

    Batch IDs restart at 0 in every new `checkpoint_dir`, so the load ID also includes the query
    ID stored there. The query is named after the target, which prevents a session from starting
    a second query on the same target.
    """
    streams = stream.sparkSession.streams
    query_name = f"export to {target.name()}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        [query] = [query for query in streams.active if query.name == query_name]
        load_batch(batch, f"{query.id}-{batch_id}")

    writer = stream.writeStream.queryName(query_name).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(process_batch)


def with_load_id(df: DataFrame, load_id: str) -> DataFrame:
    """Add a `load_id` column identifying the load each row belongs to."""
    return df.select("*", F.lit(load_id).alias(LOAD_ID))


def append_once(
    df: DataFrame, target: Target, load_id: str, types: TypeMappingLike = None
) -> None:
    """Append `df` idempotently, replacing any rows previously written with the same `load_id`."""
    replace_values(with_load_id(df, load_id), target, LOAD_ID, [load_id], types)


def compact_loads(target: Target) -> None:
    """Compact the loads appended since the last call into one load ID, and thus one partition.

    Each stream's latest load keeps its ID because it may be replayed. Call this between
    micro-batches, as often as needed to limit the number of partitions in the catalog.
    """
    target.recover()
    batches = (
        target.distinct_values(LOAD_ID)
        .filter("value RLIKE '-[0-9]+$'")
        .selectExpr(
            "value",
            "regexp_replace(value, '[0-9]+$', '') AS stream",
            "bigint(substring_index(value, '-', -1)) AS batch_no",
        )
    )
    batches_with_latest = batches.selectExpr(
        "*", "max(batch_no) OVER (PARTITION BY stream) AS last_no"
    )
    load_ids = [
        row.value for row in batches_with_latest.filter("batch_no < last_no").collect()
    ]
    if len(load_ids) > 1:
        compacted_id = uuid.uuid4().hex
        ids_sql = ", ".join(map(literal, [*load_ids, compacted_id]))
        keys = batches.sparkSession.sql(f"VALUES {ids_sql} AS keys({LOAD_ID})")
        df = target.read_near(keys).filter(f"{LOAD_ID} IN ({ids_sql})")
        target.replace(keys, df.withColumn(LOAD_ID, F.lit(compacted_id)))
