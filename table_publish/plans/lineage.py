"""Use table lineage to determine export order and detect stale targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_publish.functions.parameters import parameter
from table_publish.operators.skew import shuffled_lookup
from table_publish.plans.runs import target_name
from table_publish.plans.walks import longest_paths, find_reachable
from table_publish.storage import checkpoint

# A hub is a table with at least `_HUB_LINKS` direct upstream dependencies, making up at least
# `_HUB_FRACTION` of all edges. The fraction caps the number of hubs.
_HUB_LINKS = 100
_HUB_FRACTION = 0.001


def assign_dependency_waves(tables: DataFrame, lineage: DataFrame) -> DataFrame:
    """Assign each table to a later wave than all of its upstream dependencies in `tables`.

    A table's wave is the length of the longest dependency path leading to it. This is undefined
    for tables in or downstream of a cycle, which are marked `blocked` and have a null wave.
    """
    table_ids = tables.select("table_id")
    edges = shuffled_lookup(_links(lineage), table_ids, ["table_id"], "semi")
    edges = shuffled_lookup(
        edges, table_ids.toDF("upstream_id"), ["upstream_id"], "semi"
    )
    waves = longest_paths(table_ids.selectExpr("table_id AS node", "0 AS value"), edges)
    waves = waves.selectExpr("node AS table_id", "length AS wave")
    assignments = shuffled_lookup(table_ids, waves, ["table_id"], "left")
    return assignments.withColumn("blocked", F.isnull("wave"))


def find_stale_targets(
    runs: DataFrame, lineage: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Flag targets with an input partition created after their last successful export started.

    Sample runs are ignored.
    """
    successful_runs = runs.filter(
        (F.col("outcome") == "ok") & parameter("sample_data").isNull()
    )
    latest_exports = checkpoint(
        successful_runs.select(target_name(), "started_at", "run_id", "table_id")
        .dropna()
        .groupBy("target_name")
        .agg(F.max(F.struct("started_at", "run_id", "table_id")).alias("last"))
        .selectExpr("target_name", "last.table_id", "last.started_at AS exported_at")
    )
    input_stats = summarize_inputs(latest_exports, lineage, partitions)
    return shuffled_lookup(latest_exports, input_stats, ["table_id"]).selectExpr(
        "*", "(newest_data_at > exported_at) IS TRUE AS stale"
    )


def find_upstream_inputs(roots: DataFrame, lineage: DataFrame) -> DataFrame:
    """Pair each distinct `table_id` in `roots` with itself and every transitive `input_id`."""
    inputs = find_reachable(
        roots.selectExpr("table_id", "table_id AS node"), _links(lineage)
    )
    return inputs.selectExpr("table_id", "node AS input_id")


def summarize_inputs(
    roots: DataFrame, lineage: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Return `input_count` and `newest_data_at` for each distinct `table_id` in `roots`.

    The inputs of a table with a single parent are the table itself plus the parent's inputs. Such
    linear chains are therefore only summarized, and inputs are enumerated once for the table at
    the upstream end of the chain.
    """
    edges = checkpoint(_links(lineage))
    latest_partitions = partitions.groupBy("table_id").agg(
        F.max("created_at").alias("created_at")
    )
    root_ids = roots.select("table_id").distinct()
    tables = root_ids.union(
        edges.selectExpr("explode(array(table_id, upstream_id))")
    ).distinct()
    tables = checkpoint(
        shuffled_lookup(tables, latest_partitions, ["table_id"], "left")
    )

    parents = edges.groupBy("table_id").agg(
        F.min("upstream_id"), F.count("*").alias("links")
    )
    chains = longest_paths(
        tables.toDF("node", "value"), parents.filter("links = 1").drop("links")
    )
    chains = chains.withColumnRenamed("node", "table_id")
    chains = shuffled_lookup(root_ids, chains, ["table_id"], "left").selectExpr(
        "table_id AS root",
        "coalesce(end, table_id) AS table_id",
        "zeroifnull(length) AS length",
        "value",
    )
    chain_stats = checkpoint(
        shuffled_lookup(
            chains, _summarize_by_traversal(chains, edges, tables), ["table_id"]
        )
    )

    # If a chain ends in a cycle, the end table's inputs may include part of the chain itself.
    may_overlap = F.expr("length > 0 AND on_cycle")
    stats = chain_stats.filter(~may_overlap).selectExpr(
        "root AS table_id",
        "length + input_count AS input_count",
        "greatest(value, newest_data_at) AS newest_data_at",
    )
    remaining = chain_stats.filter(may_overlap).selectExpr("root AS table_id")
    return (
        stats
        if remaining.isEmpty()
        else stats.union(
            _summarize_by_traversal(remaining, edges, tables).drop("on_cycle")
        )
    )


def _summarize_by_traversal(
    roots: DataFrame, edges: DataFrame, tables: DataFrame
) -> DataFrame:
    """Summarize inputs by traversing the graph, and flag each root that may be `on_cycle`.

    This avoids pairing a hub's many downstream tables with its many upstream tables. Each root's
    local traversal stops at the hubs, and the hubs' inputs are computed once for all roots that
    reach the same set of hubs.
    """
    hubs = _find_hubs(edges)
    local_inputs = find_upstream_inputs(
        roots, edges.filter(~F.col("table_id").isin(hubs))
    )
    root_hubs = local_inputs.filter(F.col("input_id").isin(hubs)).groupBy("table_id")
    root_hubs = checkpoint(
        root_hubs.agg(F.sort_array(F.collect_set("input_id")).alias("hubs"))
    )
    hub_inputs = (
        root_hubs.select("hubs").distinct().selectExpr("hubs", "explode(hubs) AS node")
    )
    hub_inputs = (find_reachable(hub_inputs, edges) if hubs else hub_inputs).selectExpr(
        "hubs", "node AS input_id"
    )

    # A root is in a cycle if one of its local inputs depends on it, or it is upstream of its hubs.
    reversed_edges = edges.toDF("input_id", "table_id")
    local_cycles = shuffled_lookup(
        local_inputs, reversed_edges, ["input_id", "table_id"], "semi"
    )
    hub_cycles = shuffled_lookup(
        root_hubs, hub_inputs.toDF("hubs", "table_id"), ["hubs", "table_id"], "semi"
    )
    cyclic_roots = local_cycles.select("table_id").union(hub_cycles.select("table_id"))

    local_inputs = shuffled_lookup(local_inputs, root_hubs, ["table_id"], "left")
    local_inputs = shuffled_lookup(
        local_inputs, hub_inputs, ["hubs", "input_id"], "anti"
    )
    hub_stats = shuffled_lookup(
        root_hubs, _aggregate_input_stats(hub_inputs, "hubs", tables), ["hubs"]
    )
    return (
        _aggregate_input_stats(local_inputs, "table_id", tables)
        .unionByName(hub_stats.drop("hubs"))
        .unionByName(cyclic_roots, allowMissingColumns=True)
        .groupBy("table_id")
        .agg(
            F.sum("input_count").alias("input_count"),
            F.max("newest_data_at").alias("newest_data_at"),
            F.bool_or(F.isnull("input_count")).alias("on_cycle"),
        )
    )


def _links(lineage: DataFrame) -> DataFrame:
    """Return the distinct lineage edges, excluding self-loops and null ids."""
    return (
        lineage.filter("table_id != upstream_id")
        .select("table_id", "upstream_id")
        .distinct()
    )


def _find_hubs(lineage: DataFrame) -> list[int]:
    min_edges = max(_HUB_LINKS, _HUB_FRACTION * lineage.count())
    hubs = lineage.groupBy("table_id").count().filter(F.col("count") >= min_edges)
    return [hub.table_id for hub in hubs.dropna().collect()]


def _aggregate_input_stats(
    inputs: DataFrame, group_col: str, tables: DataFrame
) -> DataFrame:
    return (
        shuffled_lookup(inputs, tables.toDF("input_id", "newest"), ["input_id"], "left")
        .groupBy(group_col)
        .agg(F.count("*").alias("input_count"), F.max("newest").alias("newest_data_at"))
    )
