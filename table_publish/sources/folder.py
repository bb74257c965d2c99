"""Read partitioned folders that are not registered in a catalog."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from table_publish.errors import PartitionError
from table_publish.functions.partition_specs import (
    get_segment_key,
    decode_segment_value,
    split_spec,
)
from table_publish.storage import list_subfolders


def read_folder(
    spark: SparkSession,
    path: str,
    partition_ddl: str,
    file_format: str = "parquet",
    spec: str = "",
) -> DataFrame:
    """Read a folder of `key=value` partitions, or only the partition identified by `spec`.

    Partition column types come from `partition_ddl`. Spark would otherwise infer them from folder
    names, turning '007' into 7 or shifting a timestamp with an offset to the session time zone.
    """
    partition_fields = {
        field.name.lower(): field for field in StructType.fromDDL(partition_ddl)
    }
    reader = spark.read.format(file_format).option("basePath", path)
    folder = f"{path}/{_escape_glob(spec)}"
    inferred_schema = reader.load(folder).schema
    if missing := partition_fields.keys() - {
        name.lower() for name in inferred_schema.names
    }:
        raise PartitionError(
            f"{path} is not partitioned by {', '.join(sorted(missing))}"
        )
    schema = StructType(
        [partition_fields.get(field.name.lower(), field) for field in inferred_schema]
    )
    return reader.schema(schema).load(folder)


def read_latest_folder(
    spark: SparkSession, path: str, partition_ddl: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the latest non-empty partition with no null key.

    `partition_ddl` lists the partition columns, outermost first. The partition is selected from
    folder names, so files in older partitions are never listed.
    """
    for spec in _iter_partitions_descending(
        spark, path, StructType.fromDDL(partition_ddl).fields
    ):
        try:
            df = read_folder(spark, path, partition_ddl, file_format, spec)
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                continue
            raise
        if not df.isEmpty():
            return df
    raise PartitionError(
        f"{path} has no partition by {partition_ddl} with rows and no null key"
    )


def _iter_partitions_descending(
    spark: SparkSession, path: str, fields: Sequence[StructField]
) -> Iterator[str]:
    """Yield partition specs under `path` in descending value order, listing each level lazily."""
    field, *child_fields = fields
    listing = F.lit("/".join(list_subfolders(spark, path)))
    value = decode_segment_value(F.col("name")).try_cast(field.dataType)
    folder_names = (
        spark.range(0, 1, 1, 1)
        .select(F.explode(split_spec(listing)).alias("name"))
        .filter(
            (F.lower(get_segment_key(F.col("name"))) == field.name.lower())
            & value.isNotNull()
        )
        .sortWithinPartitions(value.desc(), F.desc("name"))
    )
    for (name,) in folder_names.collect():
        child_specs = (
            _iter_partitions_descending(spark, f"{path}/{name}", child_fields)
            if child_fields
            else [""]
        )
        yield from (f"{name}/{spec}" for spec in child_specs)


def _escape_glob(name: str) -> str:
    return re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", name)
