"""Limit the number of tasks that write to a target concurrently."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from table_publish.errors import ConfigurationError
from table_publish.storage import get_file_sizes, scratch_folder, list_subfolders
from table_publish.targets.base import DEFAULT_WRITERS

WRITERS_SETTING = "spark.table_publish.max_writers"

# The maximum number of rows in each of a writer's scratch files, and the approximate number of
# bytes that one task reads from them.
_ROWS_PER_FILE = 500_000
_BYTES_PER_TASK = 64 * 2**20

_WRITER_COLUMN = "publish_writer"


def get_max_writers(spark: SparkSession) -> int:
    """Return the maximum number of concurrent write tasks from the session config (default 5)."""
    return int(spark.conf.get(WRITERS_SETTING, str(DEFAULT_WRITERS)))


def split_into_waves(
    df: DataFrame, max_writers: int | None, balance: bool
) -> Iterator[DataFrame]:
    """Split `df` into DataFrames of at most `max_writers` partitions, to be written sequentially.

    Without `balance`, the existing partitions of `df` are used, such as one per input split. There
    is no shuffle, and losing an executor costs one such task regardless of table size.

    With `balance`, rows are distributed round-robin across exactly `max_writers` writers. The load
    is even regardless of skew, and upstream stages run on the whole cluster. Each wave holds a
    bounded batch of every writer's rows, and is readable until the iterator is exhausted or closed.
    """
    if max_writers is None:
        yield df
    elif max_writers < 1:
        raise ConfigurationError(f"max_writers must be at least 1, not {max_writers}")
    elif balance:
        yield from _split_into_balanced_waves(df, max_writers)
    else:
        yield from _split_by_partitions(df, max_writers)


def _split_into_balanced_waves(df: DataFrame, num_writers: int) -> Iterator[DataFrame]:
    """Materialize `df` partitioned by writer, then read a few files per writer in each wave."""
    spark = df.sparkSession

    def read_files(paths: list[str]) -> DataFrame:
        return spark.read.schema(df.schema).parquet(*paths)

    # The ID's lower 33 bits are the row number within a partition. Adding the partition ID staggers
    # the writer that each task starts with.
    round_robin_index = F.monotonically_increasing_id() % 2**33 + F.spark_partition_id()
    assigned_df = df.select(
        "*", (round_robin_index % num_writers).alias(_WRITER_COLUMN)
    )
    with scratch_folder(spark) as folder:
        assigned_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).partitionBy(
            _WRITER_COLUMN
        ).parquet(folder)
        writer_dirs = list_subfolders(spark, folder)
        file_sizes_by_writer = [
            get_file_sizes(spark, f"{folder}/{name}", ".parquet")
            for name in writer_dirs
        ]
        for wave in _assign_files_to_waves(file_sizes_by_writer):
            # Without the empty scan, Spark would merge the single-partition inputs into one task.
            yield reduce(
                DataFrame.union,
                (read_files(paths).coalesce(1) for paths in wave),
                read_files([]),
            )


def _assign_files_to_waves(
    file_sizes_by_writer: list[dict[str, int]],
) -> list[list[list[str]]]:
    """Group file paths by wave, then by writer, so that every writer has files in every wave."""
    max_writer_bytes = max(
        (sum(sizes.values()) for sizes in file_sizes_by_writer), default=1
    )
    num_waves = min(
        [-(-max_writer_bytes // _BYTES_PER_TASK), *map(len, file_sizes_by_writer)]
    )
    sorted_paths = [sorted(sizes, key=sizes.get) for sizes in file_sizes_by_writer]
    return [
        [paths[wave::num_waves] for paths in sorted_paths] for wave in range(num_waves)
    ]


def _split_by_partitions(
    df: DataFrame, partitions_per_wave: int
) -> Iterator[DataFrame]:
    """Yield batches of partitions by pruning the RDD. A filter would still launch a task for each."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    internal_rdd = df._jdf.queryExecution().toRdd()
    for partition_ids in batched(
        range(internal_rdd.getNumPartitions()), partitions_per_wave
    ):
        partition_filter = jvm.PythonUtils.toSeq(list(partition_ids)).toSet()
        pruned_rdd = jvm.org.apache.spark.rdd.PartitionPruningRDD.create(
            internal_rdd, partition_filter
        )
        jdf = spark._jsparkSession.internalCreateDataFrame(
            pruned_rdd, df._jdf.schema(), False
        )
        yield DataFrame(jdf, spark)
