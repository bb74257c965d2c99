"""Tests for reading partitioned tables and directories."""

from __future__ import annotations

from pathlib import Path

import pytest

from table_publish import (
    list_partitions,
    read_folder,
    read_latest_folder,
    read_latest_partition,
    read_partition,
)
from table_publish.errors import PartitionError
from table_publish.functions.partition_specs import NULL_PARTITION, parse_spec
from table_publish.sources.catalog import get_latest_partition, partition_sizes
from tests.support import bag

ROWS = [
    *((1, 9, "a/b"), (2, 10, "x+y z"), (3, 10, None)),
    *((4, 2, "q=1"), (5, 10, "p%q"), (6, 2, "o'k\\")),
]


@pytest.fixture
def table(spark, schema) -> str:
    df = spark.createDataFrame(ROWS, "id int, k int, m string")
    df.coalesce(1).write.partitionBy("k", "m").saveAsTable(f"{schema}.source")
    return f"{schema}.source"


def test_list_partitions_returns_specs_and_decoded_values(spark, table):
    assert bag(list_partitions(spark, table).select("spec", "values.*")) == bag(
        [
            ("k=9/m=a%2Fb", 9, "a/b"),
            ("k=10/m=x+y z", 10, "x+y z"),
            (f"k=10/m={NULL_PARTITION}", 10, None),
            ("k=2/m=q%3D1", 2, "q=1"),
            ("k=10/m=p%25q", 10, "p%q"),
            ("k=2/m=o%27k%5C", 2, "o'k\\"),
        ]
    )


def test_read_partition_returns_rows_matching_spec(spark, table):
    for spec, values in list_partitions(spark, table).collect():
        expected = [row for row in ROWS if row[1:] == tuple(values)]
        assert bag(read_partition(spark, table, spec)) == bag(expected)
    assert read_partition(spark, table, "K=10").count() == 3
    assert read_partition(spark, table, "k=9/m=a%252Fb").isEmpty()


def test_partition_sizes_includes_empty_partitions(spark, table):
    spark.sql(f"ALTER TABLE {table} ADD PARTITION (k = 1, m = 'none')")
    sizes = dict(partition_sizes(spark, table).select("spec", "row_count").collect())
    assert sizes.pop("k=1/m=none") == 0
    assert list(sizes.values()) == [1] * len(ROWS)


def test_get_latest_partition_orders_by_value_or_name(spark, table):
    assert get_latest_partition(spark, table, "value") == "k=10/m=x+y z"
    assert get_latest_partition(spark, table, "name") == "k=9/m=a%2Fb"


def test_read_latest_partition_prunes_other_partitions(spark, table, tmp_path):
    for path in tmp_path.rglob("*.parquet"):
        if path.parent.name != "m=x+y z":
            path.write_text("deliberately corrupted for the test")
    assert bag(read_latest_partition(spark, table)) == bag([(2, 10, "x+y z")])


def test_rejects_tables_without_usable_partitions(spark, schema):
    spark.sql(f"CREATE TABLE {schema}.plain (id int) USING parquet")
    spark.sql(
        f"CREATE TABLE {schema}.parted (id int, k int) USING parquet PARTITIONED BY (k)"
    )
    with pytest.raises(PartitionError, match="not partitioned"):
        read_latest_partition(spark, f"{schema}.plain")
    with pytest.raises(PartitionError, match="no partition"):
        read_latest_partition(spark, f"{schema}.parted")
    spark.sql(f"INSERT INTO {schema}.parted VALUES (1, NULL)")
    with pytest.raises(PartitionError, match="no partition"):
        read_latest_partition(spark, f"{schema}.parted")
    with pytest.raises(PartitionError, match="not partitioned by id"):
        read_partition(spark, f"{schema}.parted", "id=1")


def test_parse_spec_decodes_values_only_once():
    decoded = parse_spec(f"a=%252F+%e9%zz/b=x=y/c={NULL_PARTITION}/d=я")
    assert decoded == {"a": "%2F+é%zz", "b": "x=y", "c": None, "d": "я"}


@pytest.mark.parametrize("spec", ["", "a", "a=1/", "a=1/a=2"])
def test_parse_spec_rejects_malformed_specs(spec):
    with pytest.raises(PartitionError):
        parse_spec(spec)


def test_folder_partition_columns_use_declared_types(spark, tmp_path: Path):
    rows = [(1, "007", "03:00+03"), (2, "9", "a%3Ab"), (3, "10", "x"), (4, "99", None)]
    folder = str(tmp_path / "folder")
    df = spark.createDataFrame(rows, "id int, k string, m string")
    df.write.partitionBy("k", "m").parquet(folder)
    assert bag(read_folder(spark, folder, "k string, m string")) == bag(rows)
    assert bag(read_latest_folder(spark, folder, "k string, m string")) == bag(
        [rows[1]]
    )
    assert bag(read_latest_folder(spark, folder, "k int, m string")) == bag(
        [(3, 10, "x")]
    )
    with pytest.raises(PartitionError, match="not partitioned by day"):
        read_folder(spark, folder, "day date")


def test_read_latest_folder_selects_by_name_and_skips_empty_partitions(
    spark, tmp_path: Path
):
    folder = str(tmp_path / "folder")
    df = spark.createDataFrame([(1, "a"), (2, "b}{*")], "id int, k string")
    df.write.partitionBy("k").parquet(folder)
    for path in tmp_path.glob("folder/k=a/*.parquet"):
        path.write_text("deliberately corrupted for the test")
    df.select("id").limit(0).write.parquet(f"{folder}/k=c")
    for name in ("k=d", "other=e", "_temporary"):
        (tmp_path / "folder" / name).mkdir()
    assert bag(read_latest_folder(spark, folder, "k string")) == bag([(2, "b}{*")])
    with pytest.raises(PartitionError, match="no partition"):
        read_latest_folder(spark, folder, "day date")
