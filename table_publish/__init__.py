"""Publish warehouse tables to a database or to the Spark catalog, safely and at scale."""

from table_publish.operators.cleaning import publish_with_quarantine, remove_nul
from table_publish.operators.incremental import (
    append_new_rows,
    backfill_partitions,
    replace_latest_partition,
    replace_values,
    resync_partitions,
)
from table_publish.operators.merge import RevisionMerge, key_ranges, upsert
from table_publish.operators.publish import (
    Match,
    Published,
    migrate,
    overwrite_in_place,
    publish,
    restore,
)
from table_publish.operators.type_mapping import (
    ALL_TEXT,
    KEEP_TYPES,
    TypeMapping,
    map_types,
)
from table_publish.sources.catalog import (
    list_partitions,
    read_latest_partition,
    read_partition,
)
from table_publish.sources.folder import read_folder, read_latest_folder
from table_publish.targets.base import Role, Target
from table_publish.targets.catalog import CatalogTarget
from table_publish.targets.connection import Database
from table_publish.targets.database import DatabaseTarget

__all__ = [
    "ALL_TEXT",
    "KEEP_TYPES",
    "CatalogTarget",
    "Database",
    "DatabaseTarget",
    "Match",
    "Published",
    "RevisionMerge",
    "Role",
    "Target",
    "TypeMapping",
    "append_new_rows",
    "backfill_partitions",
    "key_ranges",
    "list_partitions",
    "map_types",
    "migrate",
    "overwrite_in_place",
    "publish",
    "publish_with_quarantine",
    "read_folder",
    "read_latest_folder",
    "read_latest_partition",
    "read_partition",
    "remove_nul",
    "replace_latest_partition",
    "replace_values",
    "restore",
    "resync_partitions",
    "upsert",
]
