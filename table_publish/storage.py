"""Shared storage for executors, checkpoints that survive executor loss, and cleanup.

All file deletion in the library goes through `remove_owned_folder`, which only accepts folders
allocated by `allocate_folder` in the current process, and their subfolders.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import accumulate, count

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from table_publish.errors import ConfigurationError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_own_folders: set[str] = set()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which lies under `spark.checkpoint.dir`.

    A session on a single machine gets a temporary folder if it names none. A cluster must name
    one, since a folder on one machine is out of reach for the others.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if folder is None and not sc.master.startswith("local"):
            raise ConfigurationError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="table-publish-"))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder.

    Its shuffle files are released immediately instead of waiting for garbage collection.
    """
    shared_folder(df.sparkSession)
    df_copy = df.select("*")
    checkpointed = df_copy.checkpoint()
    df_copy.rdd.cleanShuffleDependencies()
    return checkpointed


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder path under the shared folder, and remove the folder on exit."""
    folder = allocate_folder(f"{shared_folder(spark)}/scratch")
    try:
        yield folder
    finally:
        remove_owned_folder(spark, folder)


@contextmanager
def scratch_tables(
    spark: SparkSession, rows_per_file: int = 0
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame with a distributed write and reads it back.

    The Parquet files go to a scratch folder under the shared folder and are removed on exit.
    """
    table_ids = count()

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(table_ids)}"
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    with scratch_folder(spark) as folder:
        yield materialize


def allocate_folder(parent: str) -> str:
    """Generate a unique folder path under `parent` and register it as owned by this run."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    _own_folders.add(folder)
    return folder


def list_owned_folders(parent: str) -> list[str]:
    """List the folders this run has allocated directly under `parent` and not yet removed."""
    return [
        folder for folder in sorted(_own_folders) if folder.rpartition("/")[0] == parent
    ]


def is_own_folder(folder: str) -> bool:
    """Return whether this run owns `folder` or one of its ancestors."""
    segments = folder.split("/")
    return ".." not in segments and not _own_folders.isdisjoint(
        accumulate(segments, "{}/{}".format)
    )


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder owned by this run, or a subfolder of one."""
    if not is_own_folder(folder):
        raise ValueError(f"{folder} was not made by this run")
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.delete(path, True)
    _own_folders.discard(folder)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the immediate subfolder names of `folder`, or an empty list if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    statuses = file_system.listStatus(path) if file_system.exists(path) else []
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def get_file_sizes(spark: SparkSession, folder: str, suffix: str) -> dict[str, int]:
    """Map path to size in bytes for files directly under `folder` whose names end in `suffix`."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in file_system.listStatus(path)
    }
    return {
        f"{folder}/{name}": size
        for name, size in sizes.items()
        if name.endswith(suffix)
    }


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` as a URI, since catalogs resolve relative paths against a schema location."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _get_filesystem_and_path(
    spark: SparkSession, folder: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path
