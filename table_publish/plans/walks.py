"""Traverse a directed graph to any depth, given edges with columns (from, to).

Each iteration writes only new or unresolved rows to the shared folder, which keeps query plans
short and limits the cost of a lost executor to one iteration. Path doubling is applied to nodes
with a low out-degree, so a chain of a thousand nodes takes about ten iterations. High-degree nodes
are never skipped, since that would cross join their edges, but they do not slow down the rest of
the graph. Both sides of every join grow with the graph, so neither is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_publish.operators.skew import shuffled_lookup
from table_publish.storage import checkpoint, scratch_tables

# Maximum out-degree of a node that path doubling may skip.
_FEW_LINKS = 4


def longest_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Aggregate the paths from each `node` to sink nodes, omitting nodes that can reach a cycle.

    `nodes` must have one row per `node`, with a `value`, and include both endpoints of every edge.
    The result has the maximum `length`, `end` and `value` across each node's paths.
    """
    edges = edges.toDF("node", "next")
    null_node = F.lit(None).cast(edges.schema["next"].dataType)
    agg_cols = ["length", "end", "value"]
    with scratch_tables(nodes.sparkSession) as materialize:
        paths = shuffled_lookup(nodes, edges, ["node"], "left").withColumns(
            {
                "length": F.isnotnull("next").cast("int"),
                "end": F.nvl2("next", null_node, "node"),
            }
        )
        resolved = paths.limit(0)
        while True:
            paths = materialize(_with_link_counts(paths))
            newly_resolved = paths.filter("links = 0").drop("links")
            if newly_resolved.isEmpty():
                return checkpoint(resolved.select("node", *agg_cols))
            resolved = resolved.unionByName(newly_resolved)

            low_degree_paths = paths.filter(F.col("links").between(1, _FEW_LINKS)).drop(
                "links"
            )
            next_hop = F.struct("next", *agg_cols).alias("onward")
            shortcuts = resolved.unionByName(low_degree_paths).select(
                F.col("node").alias("next"), next_hop
            )
            # A length can only overflow on a cycle, and those paths are never returned.
            unresolved = paths.filter("links > 0")
            extended_paths = shuffled_lookup(
                unresolved, shortcuts, ["next"], "left"
            ).selectExpr(
                "node",
                "nvl2(onward, onward.next, next) AS next",
                "zeroifnull(try_add(length, zeroifnull(onward.length))) AS length",
                "coalesce(onward.end, end) AS end",
                "greatest(onward.value, value) AS value",
            )
            max_exprs = (F.max(name).alias(name) for name in agg_cols)
            paths = extended_paths.groupBy("node", "next").agg(*max_exprs)


def find_reachable(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each row of `start_nodes` once per `node` reachable via `edges`, including its own."""
    with scratch_tables(start_nodes.sparkSession) as materialize:
        visited = frontier = materialize(start_nodes.distinct())
        all_edges = longest_edges = materialize(edges.toDF("node", "next"))
        while not frontier.isEmpty():
            neighbors = shuffled_lookup(frontier, all_edges, ["node"]).withColumn(
                "node", F.col("next")
            )
            frontier = materialize(
                _distinct_unvisited_rows(neighbors.select(start_nodes.columns), visited)
            )
            visited = visited.union(frontier)
            if not longest_edges.isEmpty():
                low_degree_edges = (
                    _with_link_counts(longest_edges)
                    .filter(F.col("links") <= _FEW_LINKS)
                    .drop("links")
                )
                first_hop, second_hop = low_degree_edges.toDF(
                    "node", "via"
                ), low_degree_edges.toDF("via", "next")
                two_hop_paths = shuffled_lookup(first_hop, second_hop, ["via"])
                longest_edges = materialize(
                    two_hop_paths.drop("via").filter("node != next").distinct()
                )
                all_edges = all_edges.union(longest_edges)
        return checkpoint(visited)


def _distinct_unvisited_rows(df: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the distinct rows not in `visited`. Unlike `subtract`, this never broadcasts."""
    combined = df.selectExpr("*", "true AS _is_new").union(
        visited.selectExpr("*", "false")
    )
    flagged = combined.groupBy(df.columns).agg(F.every("_is_new").alias("_is_new"))
    return flagged.filter("_is_new").drop("_is_new")


def _with_link_counts(edges: DataFrame) -> DataFrame:
    out_degrees = edges.groupBy("node").agg(F.count("next").alias("links"))
    return shuffled_lookup(edges, out_degrees, ["node"])
