"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_publish.operators.skew import lookup
from table_publish.storage import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with a representative node of its component as the `label`.

    `edges` has integer endpoints `a` and `b`. Each iteration relabels every node with its
    lowest-hash neighbour (including itself) and drops self-loops. A star converges in two
    iterations and a chain in O(log n). Adjacency lists are never collected in a single task.
    """
    edges = checkpoint(edges.select("a", "b"))
    label_maps = []
    while not edges.isEmpty():
        endpoints = F.explode(F.array("a", "b"))
        neighbours = edges.withColumn("node", endpoints).select(
            "node", endpoints.alias("neighbour")
        )
        min_neighbour = F.min_by("neighbour", F.xxhash64("neighbour")).alias("label")
        label_maps.append(checkpoint(neighbours.groupBy("node").agg(min_neighbour)))
        relabelled = relabel(relabel(edges, "a", label_maps[-1]), "b", label_maps[-1])
        canonical_edges = relabelled.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = checkpoint(canonical_edges.filter("a != b").distinct())
    if not label_maps:
        return edges.toDF("node", "label")
    return reduce(
        lambda acc, label_map: relabel(label_map, "label", acc), reversed(label_maps)
    )


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each value of `column` that matches a `node` in `labels` with its `label`."""
    label_map = labels.select(
        F.col("node").alias(column), F.col("label").alias("_label")
    )
    joined = lookup(df, label_map, [column], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")
