"""Tests that results stay correct and partitions stay balanced under key skew."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from table_publish.operators.skew import lookup, with_preceding
from tests.support import bag, get_executed_plan, create_df, settings

# Lower the thresholds so Spark plans a few thousand rows as it would a large table.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where 50% of rows have key 0 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 499 END AS k"
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(0, 30_000, 1, 8).selectExpr(
            "id", key_expr, "nullif(hash(id) % 999, 3) AS v"
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_join_and_splits_skewed_partition(skewed, how):
    totals_df = (
        skewed.filter("k IS NULL OR k < 250")
        .groupBy("k")
        .agg(F.sum("v").alias("total"))
    )
    result_df = lookup(skewed, totals_df, ["k"], how)
    assert bag(result_df) == bag(
        skewed.join(totals_df, "k", how).select(result_df.columns)
    )
    assert "skew=true" in get_executed_plan(
        result_df.groupBy("k").agg(*map(F.max, result_df.columns))
    )


@pytest.mark.parametrize("keys", [["k"], []])
def test_running_totals_match_window_without_partition_skew(skewed, keys):
    window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "*", F.zeroifnull(F.sum("v").over(window)), F.max("v").over(window)
    )
    result_df = with_preceding(
        skewed, keys, ["id"], sums={"total": "v"}, maxima={"most": "v"}
    )
    assert bag(result_df) == bag(expected_df)
    partition_sizes_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("most").alias("rows")
    )
    assert (
        max(partition.rows for partition in partition_sizes_df.collect()) < 30_000 / 5
    )


def test_running_totals_handle_empty_input(spark):
    assert with_preceding(
        create_df(spark, [], "k int, v int"), ["k"], ["v"], {"s": "v"}
    ).isEmpty()
