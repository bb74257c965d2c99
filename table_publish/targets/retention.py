"""Find load folders no longer referenced by a catalog table and delete them after a grace period."""

from __future__ import annotations

import time
from collections.abc import Iterable
from posixpath import basename

from pyspark.sql import SparkSession

from table_publish.storage import (
    is_own_folder,
    list_owned_folders,
    remove_owned_folder,
    list_subfolders,
)
from table_publish.targets.catalog_tables import Table

# This run's loads that readers may have seen, and the time each folder was first found to be retired.
# Loads are tracked by their unique basename, since a catalog may normalize the rest of the path.
_published: set[str] = set()
_retired_since: dict[str, float] = {}


def mark_published(folder: str) -> None:
    """Mark a load folder as visible to readers. Call this before pointing any table at it."""
    _published.add(basename(folder))


def remove_unpublished(spark: SparkSession, loads_dir: str) -> None:
    """Delete this run's folders in `loads_dir` that were never published."""
    for folder in list_owned_folders(loads_dir):
        if basename(folder) not in _published:
            remove_owned_folder(spark, folder)


def retired_folders(
    spark: SparkSession, loads_dir: str, tables: Iterable[Table]
) -> list[str]:
    """List the load and partition folders under `loads_dir` that none of `tables` references."""
    load_names = list_subfolders(spark, loads_dir)
    referenced_paths = set()
    known_loads = set(load_names)
    for table in filter(Table.exists, tables):
        for segments in (
            folder.split("/") for folder in [table.entry().folder, *table.folders()]
        ):
            for start in (
                i for i, segment in enumerate(segments) if segment in known_loads
            ):
                referenced_paths.update(
                    "/".join(segments[start : end + 1])
                    for end in range(start, len(segments))
                )

    def find_unreferenced(path: str) -> list[str]:
        if path not in referenced_paths:
            return [f"{loads_dir}/{path}"]
        partitions = (
            name
            for name in list_subfolders(spark, f"{loads_dir}/{path}")
            if "=" in name
        )
        return [
            folder
            for name in partitions
            for folder in find_unreferenced(f"{path}/{name}")
        ]

    return [folder for name in load_names for folder in find_unreferenced(name)]


def remove_expired(
    spark: SparkSession, retired_paths: list[str], grace_seconds: float
) -> list[str]:
    """Delete and return this run's folders first found to be retired at least `grace_seconds` ago."""
    now = time.monotonic()
    owned_paths = filter(is_own_folder, retired_paths)
    expired_paths = [
        path
        for path in owned_paths
        if now - _retired_since.setdefault(path, now) >= grace_seconds
    ]
    for folder in expired_paths:
        remove_owned_folder(spark, folder)
        del _retired_since[folder]
    return expired_paths
