"""Catalog operations used by `CatalogTarget`.

Spark SQL relocates one partition per statement and cannot change schema and location together. The
session catalog can do either in one call, so those operations use it directly.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from table_publish.errors import UnsupportedTargetError
from table_publish.functions.column_types import column_definition
from table_publish.functions.names import literal, quote
from table_publish.functions.partition_specs import NULL_PARTITION, parse_spec
from table_publish.sources.catalog import describe_table
from table_publish.targets.partitioning import PartitionValues, Partitioning

# The table property that stores a table's partition expression.
_PARTITION_EXPRESSION_PROPERTY = "table_publish.partition_by"

# Formats in which a table consists only of the files under its location.
_FILE_FORMATS = ("parquet", "orc", "avro", "csv", "json", "hive")


@dataclass(frozen=True)
class TableMetadata:
    """Catalog metadata for a table.

    Tables with the same `columns` and `layout` can read each other's files.
    """

    folder: str
    partitioning: Partitioning
    is_managed: bool
    columns: list[tuple]
    layout: tuple


@dataclass(frozen=True)
class Table:
    """A catalog table identified by its quoted name. Tables created by this class are external."""

    spark: SparkSession
    name: str

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def entry(self) -> TableMetadata:
        """Return the table's metadata, raising an error if its location cannot be switched."""
        details = describe_table(self.spark, self.name)
        provider = details.get("provider", "").lower()
        partition_cols = details.get("partition_columns", [])
        if provider not in _FILE_FORMATS or "location" not in details:
            raise UnsupportedTargetError(f"{self.name} is not a table of plain files")
        if (
            partition_cols
            and provider != "hive"
            and details.get("partition_provider") != "Catalog"
        ):
            raise UnsupportedTargetError(
                f"the catalog does not list the partitions of {self.name}"
            )
        partitioning = Partitioning(
            tuple(partition_cols),
            details.get("table_properties", {}).get(_PARTITION_EXPRESSION_PROPERTY),
        )
        columns = [(column["name"], column["type"]) for column in details["columns"]]
        file_format = details.get("serde_library") if provider == "hive" else provider
        layout = (file_format, details.get("num_buckets"), partitioning)
        return TableMetadata(
            details["location"],
            partitioning,
            details["type"] == "MANAGED",
            columns,
            layout,
        )

    def create(
        self, template: Table | StructType, location: str, partitioning: Partitioning
    ) -> None:
        """Create the table at `location`, either like another table or as Parquet from a schema."""
        if isinstance(template, Table):
            definition = f"LIKE {template.name}"
        else:
            definition = (
                f"({', '.join(map(column_definition, template))}) USING parquet"
            )
            if partitioning.keys:
                definition += (
                    f" PARTITIONED BY ({', '.join(map(quote, partitioning.keys))})"
                )
        definition += f" LOCATION {literal(location)}"
        if partitioning.expression:
            definition += f" TBLPROPERTIES ('{_PARTITION_EXPRESSION_PROPERTY}' = {literal(partitioning.expression)})"
        self.spark.sql(f"CREATE TABLE {self.name} {definition}")

    def drop(self) -> None:
        if self.exists():
            self.spark.sql(f"DROP TABLE {self.name}")

    def rename(self, destination: Table) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {destination.name}")

    def set_folder(self, location: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {literal(location)}")

    def set_columns(self, source: Table | StructType) -> None:
        """Add and widen columns to match `source`. Partition columns are unchanged."""
        if isinstance(source, Table):
            schema = source._definition().schema()
        else:
            schema = self._parser.parseTableSchema(
                ", ".join(map(column_definition, source))
            )
        self._change("alterTableSchema", self._identifier, schema)

    def take_columns_and_folder(self, source: Table) -> None:
        """Set schema and location from `source` in one call. A Hive metastore needs the schema first."""
        if self.spark.conf.get("spark.sql.catalogImplementation") == "hive":
            self.set_columns(source)
        current_meta = self._definition()
        source_meta = source._definition()
        field_sources = [
            (
                source_meta
                if current_meta.productElementName(i) in ("schema", "storage", "stats")
                else current_meta
            )
            for i in range(current_meta.productArity())
        ]
        field_values = [meta.productElement(i) for i, meta in enumerate(field_sources)]
        self._change("alterTable", current_meta.copy(*field_values))

    def parts(self) -> set[PartitionValues]:
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {_part(name) for (name,) in partition_rows}

    def parts_among(
        self, partition_cols: Sequence[str], partitions: Collection[PartitionValues]
    ) -> set[PartitionValues]:
        """Return the subset of `partitions` that exist in the table, without listing any others."""
        jvm = self.spark._jvm
        catalog = self._catalog
        identifier = self._identifier
        to_scala_map = jvm.PythonUtils.toScalaMap
        scala_some = getattr(jvm, "scala.Some")

        def list_partition_names(partition: PartitionValues) -> list[str]:
            spec = to_scala_map(
                {
                    key: value or NULL_PARTITION
                    for key, value in zip(partition_cols, partition)
                }
            )
            return (
                catalog.listPartitionNames(identifier, scala_some(spec))
                .mkString("\n")
                .split("\n")
            )

        return {
            _part(name)
            for partition in partitions
            for name in list_partition_names(partition)
            if name
        } & set(partitions)

    def folders(self) -> list[str]:
        """List the directories that contain the table's data."""
        metadata = self.entry()
        if not metadata.partitioning.keys:
            return [metadata.folder]
        partitions = self._partitions().toIndexedSeq()
        return [
            partitions.apply(i).location().getPath() for i in range(partitions.size())
        ]

    def add_partitions_of(self, source: Table) -> None:
        self._change("createPartitions", self._identifier, source._partitions(), False)

    def switch_partitions(
        self, staging: Table, replaced_partitions: set[PartitionValues]
    ) -> None:
        """Atomically replace `replaced_partitions` with the partitions of `staging`.

        `replaced_partitions` must include every staged partition that already exists in the table.
        New partitions are added beforehand and obsolete ones dropped afterwards, while they point
        at empty directories, so only the single call that relocates them all changes any rows.
        """
        staging_meta = staging.entry()
        staged_partitions = staging.parts()
        partition_cols = staging_meta.partitioning.keys
        obsolete_partitions = replaced_partitions - staged_partitions
        staging._add_empty(
            partition_cols, obsolete_partitions, f"{staging_meta.folder}/_emptied"
        )
        self._add_empty(
            partition_cols,
            staged_partitions - replaced_partitions,
            f"{staging_meta.folder}/_added",
        )
        if staged_partitions or obsolete_partitions:
            self._change("alterPartitions", self._identifier, staging._partitions())
        if self._definition().stats().isDefined():
            self._change("alterTableStats", self._identifier, self._nothing)
        if obsolete_partitions:
            clauses = ", ".join(
                _partition_clause(partition_cols, partition)
                for partition in obsolete_partitions
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP {clauses}")

    def _add_empty(
        self,
        partition_cols: Sequence[str],
        partitions: Collection[PartitionValues],
        base_dir: str,
    ) -> None:
        clauses = [
            f"{_partition_clause(partition_cols, partition)} LOCATION {literal(f'{base_dir}/{i}')}"
            for i, partition in enumerate(partitions)
        ]
        if clauses:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(clauses)}")

    @property
    def _catalog(self) -> JavaObject:
        return self.spark._jsparkSession.sessionState().catalog()

    @property
    def _parser(self) -> JavaObject:
        return self.spark._jsparkSession.sessionState().sqlParser()

    @property
    def _identifier(self) -> JavaObject:
        return self._parser.parseTableIdentifier(self.name)

    @property
    def _nothing(self) -> JavaObject:
        return self.spark._jvm.scala.Option.empty()

    def _definition(self) -> JavaObject:
        return self._catalog.getTableRawMetadata(self._identifier)

    def _partitions(self) -> JavaObject:
        return self._catalog.listPartitions(self._identifier, self._nothing)

    def _change(self, method_name: str, *args: object) -> None:
        getattr(self._catalog, method_name)(*args)
        self.spark.catalog.refreshTable(self.name)


def _part(partition_name: str) -> PartitionValues:
    return tuple(parse_spec(partition_name).values())


def _partition_clause(partition_cols: Sequence[str], partition: PartitionValues) -> str:
    values = ("NULL" if value is None else literal(value) for value in partition)
    return f"PARTITION ({', '.join(f'{quote(key)} = {value}' for key, value in zip(partition_cols, values))})"
