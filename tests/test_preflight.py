"""Tests that preflight checks agree with the export's own validation of run parameters."""

from __future__ import annotations
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    NullType,
    StructField,
    StructType,
)

from table_publish import Match, TypeMapping
from table_publish.errors import OverrideError, SchemaMismatchError
from table_publish.functions.column_types import (
    is_supported_type_name,
    resolve_override_type,
)
from table_publish.operators.publish import match_columns
from table_publish.operators.type_mapping import parse_overrides
from table_publish.plans.preflight import find_refused_runs
from tests.support import bag, data_dir, create_df

TYPE_NAMES = [
    *(
        "int8",
        "double   precision",
        "varchar(64)",
        "character (3)",
        "dec(38)",
        "numeric(5, 5)",
    ),
    "numeric",
    *(
        "",
        "money",
        "varchar(0)",
        "char(1)x",
        "decimal(39)",
        "decimal(0)",
        "decimal(2,3)",
    ),
    *("decimal(5,99999999999999999999)", "struct<a:int>"),
]


def is_supported_type(type_name: str) -> bool:
    try:
        resolve_override_type(
            parse_overrides(f"c: {type_name}")["c"], "c", IntegerType()
        )
    except OverrideError:
        return False
    return True


def parse_listed_type(name: str) -> DataType:
    """Parse a warehouse or database catalog type name into a Spark data type."""
    name = name.lower().strip()
    return (
        resolve_override_type(name, "c", LongType())
        if is_supported_type(name)
        else DataType.fromDDL(name)
    )


def reference_column_problems(
    source_columns: list[tuple], overrides: dict, target_columns: list | None
) -> Iterator[tuple]:
    source_names = [name for name, _ in source_columns]
    target_types = {}
    if target_columns is not None:
        target_names = [
            (column or {}).get("column_name") or "" for column in target_columns
        ]
        target_schema = StructType(
            [StructField(name, NullType()) for name in target_names]
        )
        try:
            match_columns(source_names, target_schema, Match.NAME_AND_ORDER)
            target_types = {
                name: parse_listed_type(target_column["data_type"])
                for name, target_column in zip(source_names, target_columns)
            }
        except SchemaMismatchError:
            pairs = enumerate(
                zip_longest(source_names, map(str.lower, target_names)), 1
            )
            yield "column_mismatch", next(
                str(position)
                for position, (source_name, target_name) in pairs
                if source_name != target_name
            )
    for name, data_type in source_columns:
        entry_no, type_name = overrides.get(name, (None, None))
        if type_name and not is_supported_type(type_name):
            yield "unknown_type", str(entry_no)
            continue
        try:
            column_schema = StructType([StructField("c", data_type)])
            stored_types = {"c": target_types[name]} if target_types else None
            TypeMapping(type_name and f"c: {type_name}").plan(
                column_schema, stored_types
            )
        except (OverrideError, SchemaMismatchError):
            yield "impossible_cast", name


def test_type_name_validation_matches_export(spark):
    names_df = create_df(spark, [(name,) for name in TYPE_NAMES], "name string")
    result_df = names_df.select("name", is_supported_type_name(F.col("name")))
    assert bag(result_df) == bag((name, is_supported_type(name)) for name in TYPE_NAMES)
