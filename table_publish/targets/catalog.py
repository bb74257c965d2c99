"""Spark catalog targets, published by switching table or partition locations.

Every load writes its staging table to a new directory, `<schema location>/_loads/<table>/<id>`. A
refresh points the backup at the target's directories and the target at the staged ones. No data is
copied, and the target changes in a single catalog call, so it is never missing or partly updated.
Where two tables would end up sharing the same files, one of them gets a copy.

Loads never delete previously published files, since a reader may still be using them.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property
from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from table_publish.errors import (
    ConfigurationError,
    ConcurrentLoadError,
    UnsupportedTargetError,
)
from table_publish.functions.names import column, quote
from table_publish.functions.partition_specs import decode_segment_value
from table_publish.operators.skew import has_hot_key, lookup, shuffled_lookup
from table_publish.storage import allocate_folder
from table_publish.targets import retention
from table_publish.targets.base import DEFAULT_WRITERS, Role, Target
from table_publish.targets.catalog_tables import Table
from table_publish.targets.partitioning import (
    PARTITION_COLUMN,
    PartitionValues,
    Partitioning,
    is_digest_sql,
)
from table_publish.targets.writers import split_into_waves

# Writes to at most this many partitions skip the shuffle: each task writes one file per partition.
_SMALL_PARTITION_COUNT = 8

# Key sets larger than this are never broadcast, regardless of their size on disk.
_SMALL_KEY_COUNT = 500_000


@dataclass(frozen=True)
class CatalogTarget(Target):
    """A file-based table in the Spark catalog. New tables are Parquet.

    An existing table keeps its columns, format, partitioning, properties and dependent views. Its
    original files serve as the first backup and are never deleted. On a partitioned table,
    `replace` rewrites only the affected partitions.

    Args:
        max_writers: the maximum number of concurrent write tasks, or None for no limit.
        partition_by: the partition column or columns for a new table. As in any Spark table, they
            come last in the schema and store empty strings as null.
        partition_expression: an alternative to `partition_by`: a SQL expression to partition a new
            table by, such as a key range. It adds a `publish_part` column, but preserves the order
            of the other columns and allows any value in them.
    """

    spark: SparkSession
    schema: str
    table: str
    max_writers: int | None = DEFAULT_WRITERS
    partition_by: str | Sequence[str] | None = None
    partition_expression: str | None = None

    def __post_init__(self) -> None:
        if self.partition_by and self.partition_expression:
            raise ConfigurationError(
                "give partition_by or partition_expression, not both"
            )

    def exists(self, role: Role = Role.MAIN) -> bool:
        return self._table(role).exists()

    def read(self, role: Role = Role.MAIN) -> DataFrame:
        return self._stored(role).drop(PARTITION_COLUMN)

    def peek(self) -> DataFrame:
        return self.read().limit(1)

    def read_near(
        self, keys_df: DataFrame, partitions: Collection[PartitionValues] | None = None
    ) -> DataFrame:
        partitioning = self._partitioning()
        return self._read_parts(
            partitioning, partitioning.parts_of(keys_df, partitions)
        )

    def partition_values(self, keys_df: DataFrame) -> tuple[str, ...]:
        return self._partitioning().values_of(keys_df)

    def distinct_values(self, column_name: str) -> DataFrame:
        def scan_distinct_values(df: DataFrame) -> DataFrame:
            values_df = df.selectExpr(f"cast({quote(column_name)} AS string) AS value")
            return values_df.filter("value != ''").distinct()

        partitioning = self._partitioning()
        if not partitioning.is_by([column_name]):
            return scan_distinct_values(self.read())
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self._table().name}")
        partition_values_df = partitions_df.select(
            decode_segment_value(F.col("partition")).alias("value")
        ).dropna()
        if not partitioning.expression:
            return partition_values_df
        scanned_values_df = scan_distinct_values(
            self._stored().filter(is_digest_sql(PARTITION_COLUMN))
        )
        return partition_values_df.filter(f"NOT {is_digest_sql('value')}").union(
            scanned_values_df
        )

    def stage(self, df: DataFrame, balance: bool = True) -> None:
        self._write(df, self._table(Role.STAGING), self._table(), balance)

    @contextmanager
    def refreshing(self, keep_staging: bool = False) -> Iterator[None]:
        yield
        self._hand_files_to_backup()
        self.publish_staging()
        if keep_staging:
            self._copy(Role.MAIN, Role.STAGING)

    def migrate(self, df: DataFrame) -> None:
        self._write(
            df, self._table(Role.STAGING), self._table(), True, own_columns=True
        )
        self._hand_files_to_backup()
        self._switch(self._table(Role.STAGING), with_columns=True)

    def back_up(self) -> None:
        self._copy(Role.MAIN, Role.BACKUP)

    def publish_staging(self) -> None:
        self._switch(self._table(Role.STAGING))

    def restore_backup(self) -> None:
        self._copy(Role.BACKUP, Role.MAIN)

    def drop_staging(self) -> None:
        self._table(Role.STAGING).drop()
        retention.remove_unpublished(self.spark, self._loads)

    def replace(self, keys_df: DataFrame, df: DataFrame, back_up: bool = False) -> None:
        """Rewrite the partitions that `keys_df` maps to, falling back to the whole table.

        No other partition is looked up in the catalog, so the cost does not grow with table history.
        """
        main = self._table()
        staging = self._table(Role.STAGING)
        partitioning = self._partitioning()
        affected_partitions = partitioning.parts_of(keys_df)
        main_exists = main.exists()
        is_partial = main_exists and affected_partitions is not None
        replaced_partitions = (
            main.parts_among(partitioning.keys, affected_partitions)
            if is_partial
            else None
        )
        balance = self.max_writers is None and (
            affected_partitions is None
            or len(affected_partitions) > _SMALL_PARTITION_COUNT
        )
        if (
            main_exists
            and replaced_partitions != set()
            and not partitioning.is_by(keys_df.columns)
        ):
            existing_df = self._read_parts(partitioning, replaced_partitions)
            if (
                is_partial
                and balance
                and _can_use_range_anti_join(existing_df, keys_df)
            ):
                retained_df = _range_anti_join(existing_df, keys_df, partitioning)
                df = retained_df.unionByName(_rebalance_by_partition(df, partitioning))
                balance = False
            else:
                df = _anti_join(existing_df, keys_df).unionByName(df)
        try:
            self.stage(df, balance)
            if is_partial:
                if back_up:
                    self.back_up()
                retention.mark_published(staging.entry().folder)
                main.switch_partitions(staging, replaced_partitions)
            else:
                if main_exists and back_up:
                    self._hand_files_to_backup()
                self.publish_staging()
        finally:
            self.drop_staging()

    def recover(self) -> None:
        """Recover the target, also dropping any incomplete copy and refreshing the session cache."""
        self._spare.drop()
        if self.exists():
            self.spark.catalog.refreshTable(self._table().name)
        else:
            super().recover()

    def retired_folders(self) -> list[str]:
        """List the load and partition directories that no table references. Call between loads."""
        return retention.retired_folders(
            self.spark, self._loads, map(self._table, Role)
        )

    def remove_retired(self, grace_seconds: float) -> list[str]:
        """Delete and return directories this method first found retired at least `grace_seconds` ago.

        Call it periodically, between loads. It deletes only directories that this process wrote.
        """
        return retention.remove_expired(
            self.spark, self.retired_folders(), grace_seconds
        )

    @cached_property
    def _loads(self) -> str:
        schema_location = unquote(
            self.spark.catalog.getDatabase(quote(self.schema)).locationUri
        )
        return f"{schema_location}/_loads/{self.table.lower()}"

    @property
    def _spare(self) -> Table:
        """The temporary table used to build a replacement before it is swapped in."""
        return Table(
            self.spark, quote(self.schema, f"{Role.STAGING.value}{self.table}__next")
        )

    def _table(self, role: Role = Role.MAIN) -> Table:
        return Table(self.spark, quote(self.schema, role.value + self.table))

    def _stored(self, role: Role = Role.MAIN) -> DataFrame:
        return self.spark.table(self._table(role).name)

    def _partitioning(self, template: Table | None = None) -> Partitioning:
        if (template := template or self._table()).exists():
            return template.entry().partitioning
        if self.partition_expression:
            return Partitioning((PARTITION_COLUMN,), self.partition_expression)
        partition_cols = self.partition_by or ()
        return Partitioning(
            (partition_cols,)
            if isinstance(partition_cols, str)
            else tuple(partition_cols)
        )

    def _read_parts(
        self, partitioning: Partitioning, partitions: set[PartitionValues] | None
    ) -> DataFrame:
        return (
            self.read()
            if partitions is None
            else partitioning.only(self._stored(), partitions).drop(PARTITION_COLUMN)
        )

    def _write(
        self,
        df: DataFrame,
        table: Table,
        template: Table,
        balance: bool,
        own_columns: bool = False,
    ) -> None:
        """Recreate `table` from `df` in a new location, defined like `template` if that exists."""
        partitioning = self._partitioning(template)
        df = partitioning.arrange(df)
        location = allocate_folder(self._loads)
        table.drop()
        table.create(
            template if template.exists() else df.schema, location, partitioning
        )
        if own_columns:
            table.set_columns(df.schema)
        df = partitioning.checked(df)
        if partitioning.keys and balance and self.max_writers is None:
            # Rebalance so tasks do not each open a file in every partition. Skewed partitions are split.
            df = df.hint("rebalance", *map(column, partitioning.keys))
        with closing(split_into_waves(df, self.max_writers, balance)) as batches:
            for batch_df in batches:
                batch_df.write.insertInto(table.name)
        if not table.exists() or basename(table.entry().folder) != basename(location):
            raise ConcurrentLoadError(
                f"another load took over {table.name} during this one"
            )

    def _switch(self, staging: Table, with_columns: bool = False) -> None:
        """Point the main table at the files of `staging`."""
        main = self._table()
        staging_meta = staging.entry()
        main_meta = main.entry() if main.exists() else None
        if main_meta and (
            main_meta.layout != staging_meta.layout
            or main_meta.columns != staging_meta.columns
            and not with_columns
        ):
            raise UnsupportedTargetError(
                f"the new rows lack the columns or format of {self.name()}"
            )
        retention.mark_published(staging_meta.folder)
        if main_meta is None:
            staging.rename(main)
        elif staging_meta.partitioning.keys:
            if with_columns:
                main.set_columns(staging)
            main.switch_partitions(staging, main.parts())
            # The old location now holds the backup's files, which an overwrite there would delete.
            main.set_folder(staging_meta.folder)
        elif with_columns:
            main.take_columns_and_folder(staging)
        else:
            main.set_folder(staging_meta.folder)

    def _hand_files_to_backup(self) -> None:
        """Point the backup at the main table's current files before the main table is switched."""
        main = self._table()
        backup = self._table(Role.BACKUP)
        temp_table = self._spare
        main_meta = main.entry()
        backup_meta = backup.entry() if backup.exists() else None
        is_compatible = backup_meta and (backup_meta.columns, backup_meta.layout) == (
            main_meta.columns,
            main_meta.layout,
        )
        # Never point a managed table at files it did not write, since dropping it would delete them.
        if is_compatible and not (
            backup_meta.is_managed or main_meta.partitioning.keys
        ):
            backup.set_folder(main_meta.folder)
        elif backup_meta is None and not main_meta.partitioning.keys:
            backup.create(main, main_meta.folder, main_meta.partitioning)
        else:
            temp_table.drop()
            temp_table.create(main, main_meta.folder, main_meta.partitioning)
            if main_meta.partitioning.keys:
                temp_table.add_partitions_of(main)
            backup.drop()
            temp_table.rename(backup)

    def _copy(self, source: Role, destination: Role) -> None:
        """Overwrite `destination` with a physical copy of the rows in `source`."""
        temp_table = self._spare
        try:
            self._write(
                self.read(source), temp_table, self._table(source), balance=False
            )
            if destination is Role.MAIN:
                self._switch(temp_table)
            else:
                retention.mark_published(temp_table.entry().folder)
                self._table(destination).drop()
                temp_table.rename(self._table(destination))
        finally:
            temp_table.drop()


def _anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop the rows that match a row of `keys_df`. The struct join key makes matching null-safe."""
    join_key = F.struct(
        *(column(name).alias(f"_{i}") for i, name in enumerate(keys_df.columns))
    )
    join_fn = (
        lookup
        if keys_df.isLocal() or keys_df.count() <= _SMALL_KEY_COUNT
        else shuffled_lookup
    )
    unmatched_df = join_fn(
        df.withColumn("_key", join_key),
        keys_df.select(join_key.alias("_key")),
        ["_key"],
        "anti",
    )
    return unmatched_df.drop("_key")


def _can_use_range_anti_join(df: DataFrame, keys_df: DataFrame) -> bool:
    """Return False for local keys, which a join broadcasts, or a hot key, which only a join can split."""
    all_keys_df = df.select(*map(quote, keys_df.columns)).union(keys_df)
    return not (keys_df.isLocal() or has_hot_key(all_keys_df, keys_df.columns))


def _range_anti_join(
    df: DataFrame, keys_df: DataFrame, partitioning: Partitioning
) -> DataFrame:
    """Drop the same rows as `_anti_join`, using a range shuffle that also clusters by partition.

    A regular join scatters each partition's rows, so writing them requires a second shuffle.
    """
    flagged_df = df.withColumn("_goes", F.lit(False)).unionByName(
        keys_df.withColumn("_goes", F.lit(True)), allowMissingColumns=True
    )
    shuffle_cols = [
        column(name) for name in dict.fromkeys([*partitioning.keys, *keys_df.columns])
    ]
    return (
        partitioning.arrange(flagged_df)
        .repartitionByRange(*shuffle_cols)
        .withColumn("_goes", F.bool_or("_goes").over(Window.partitionBy(*shuffle_cols)))
        .filter("NOT _goes")
        .drop("_goes", PARTITION_COLUMN)
    )


def _rebalance_by_partition(df: DataFrame, partitioning: Partitioning) -> DataFrame:
    return (
        partitioning.arrange(df)
        .hint("rebalance", *map(column, partitioning.keys))
        .drop(PARTITION_COLUMN)
    )
