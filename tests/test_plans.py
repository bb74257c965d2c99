"""Tests for lineage traversal and the duration model on small synthetic inputs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter

from table_publish.errors import ConfigurationError
from table_publish.plans.durations import DEFAULT_SECONDS, DurationModel
from table_publish.plans.lineage import (
    find_stale_targets,
    find_upstream_inputs,
    assign_dependency_waves,
    summarize_inputs,
)
from table_publish.storage import shared_folder
from tests.support import bag, get_executed_plan, create_df, stages

LINEAGE_SCHEMA = "table_id bigint, upstream_id bigint"
RUNS_SCHEMA = (
    "run_id bigint, table_id bigint, planned_rows bigint, started_at timestamp_ntz,"
    " ended_at timestamp_ntz, outcome string, sample_data string, max_partition string"
)


def random_links(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    acyclic_edges = [
        (n, rng.randrange(max(0, n - 12), n)) for n in rng.choices(range(1, 40), k=50)
    ]
    return acyclic_edges + [
        (rng.randrange(20, 40), rng.randrange(20, 42)) for _ in range(4)
    ]


GRAPHS = {
    "no links": [],
    "only a cycle": [(0, 1), (1, 2), (2, 0)],
    "a long chain into a cycle": [(n + 1, n) for n in range(36)]
    + [(33, 35), (37, 0), (37, 30)],
    "odd links": [(1, 1), (2, None), (3, 99), (99, 4), (5, 3), (5, 3)],
    **{f"random {seed}": random_links(seed) for seed in range(3)},
}


@pytest.fixture(params=[*GRAPHS, "steps that stop doubling"])
def name(request, monkeypatch) -> str:
    """Return each graph name, repeating one with an edge limit too low for path doubling."""
    if request.param in GRAPHS:
        return request.param
    monkeypatch.setattr("table_publish.plans.walks._FEW_LINKS", 1)
    return "random 0"


def test_dependency_waves_match_iterative_reference(spark, name):
    tables, waves = range(40), {}
    upstream = {
        n: {u for t, u in GRAPHS[name] if t == n != u and u in tables} for n in tables
    }
    for _ in tables:
        for table in tables:
            if upstream[table] <= waves.keys():
                waves[table] = max(
                    (waves[parent] + 1 for parent in upstream[table]), default=0
                )
    result_df = assign_dependency_waves(
        spark.range(40).toDF("table_id"), create_df(spark, GRAPHS[name], LINEAGE_SCHEMA)
    )
    assert bag(result_df) == bag((n, waves.get(n), n not in waves) for n in tables)


def reference_inputs(roots: range, edges: list[tuple]) -> set[tuple]:
    pairs = {(root, root) for root in roots}
    for _ in range(42):
        pairs |= {
            (r, u) for r, n in pairs for t, u in edges if t == n and u is not None
        }
    return pairs


def test_upstream_inputs_match_iterative_reference(spark, name):
    expected = reference_inputs(range(0, 40, 3), GRAPHS[name])
    roots_df = spark.range(0, 40, 3).toDF("table_id")
    assert bag(
        find_upstream_inputs(
            roots_df.union(roots_df), create_df(spark, GRAPHS[name], LINEAGE_SCHEMA)
        )
    ) == bag(expected)


@pytest.mark.parametrize("seed", range(2))
def test_inputs_upstream_of_shared_hubs_are_counted_once(spark, monkeypatch, seed):
    monkeypatch.setattr("table_publish.plans.lineage._HUB_LINKS", 3)
    edges = random_links(seed)
    created_at = {n: n * 7 % 41 for n in range(0, 42, 2)}
    pairs = reference_inputs(range(40), edges)
    inputs_by_root = {root: {n for r, n in pairs if r == root} for root in range(40)}
    result_df = summarize_inputs(
        spark.range(40).toDF("table_id"),
        create_df(spark, edges, LINEAGE_SCHEMA),
        create_df(spark, list(created_at.items()), "table_id bigint, created_at int"),
    )
    assert bag(result_df) == bag(
        (
            root,
            len(tables),
            max((created_at[n] for n in tables if n in created_at), default=None),
        )
        for root, tables in inputs_by_root.items()
    )


def test_long_chain_has_bounded_stage_count(spark):
    tables_df = spark.range(1_000).toDF("table_id")
    with stages(spark) as executed_stages:
        waves_df = assign_dependency_waves(
            tables_df, tables_df.selectExpr("*", "table_id - 1 AS upstream_id")
        )
    assert bag(waves_df) == bag((n, n, False) for n in range(1_000))
    assert len(executed_stages) < 200


@pytest.fixture
def written(monkeypatch) -> list[int]:
    """Record the number of rows written by each graph traversal step."""
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        original_parquet(writer, path)
        row_counts.append(ds.dataset(urlparse(path).path).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return row_counts


def test_deep_chain_with_hub_has_bounded_writes_and_cleans_up_scratch_files(
    spark, written
):
    chain_edges = [(n + 1, n) for n in range(999)]
    hub_edges = [(2_000, n) for n in range(999, 1_040)] + [
        (n, 2_000) for n in range(1_040, 1_080)
    ]
    tables_df = spark.range(2_001).toDF("table_id")
    edges_df = create_df(spark, chain_edges + hub_edges, LINEAGE_SCHEMA)

    waves_df = assign_dependency_waves(tables_df, edges_df)
    assert bag(waves_df.filter("table_id IN (999, 1079)").select("wave")) == bag(
        [(999,), (1_001,)]
    )
    assert len(written) <= 15 and max(written[1:]) < 1_100

    written.clear()
    assert (
        find_upstream_inputs(tables_df.filter("table_id = 1079"), edges_df).count()
        == 1_042
    )
    assert len(written) <= 35

    written.clear()
    summary_df = summarize_inputs(
        tables_df, edges_df, tables_df.selectExpr("*", "-table_id AS created_at")
    )
    assert bag(summary_df.filter("table_id IN (999, 1079)")) == bag(
        [(999, 1_000, 0), (1079, 1_042, 0)]
    )
    assert sum(written) < 40_000
    assert not list(Path(urlparse(shared_folder(spark)).path).glob("scratch/*"))


def test_find_stale_targets_does_not_broadcast_lineage(spark, monkeypatch):
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint

    def record_plan(df):
        plans.append(get_executed_plan(df.select("*")))
        return df

    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(record_plan(df)))
    )
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    exported_at = datetime(2024, 1, 1)
    created_at = datetime(2024, 1, 2)
    run = (1, 1, None, exported_at, exported_at, "ok", None, None, "mart", "sales")
    result_df = find_stale_targets(
        create_df(
            spark, [run], f"{RUNS_SCHEMA}, target_schema string, target_table string"
        ),
        create_df(spark, [(1, 2), (2, 3), (2, 4), (3, 5), (4, 5)], LINEAGE_SCHEMA),
        create_df(
            spark, [(5, created_at)], "table_id bigint, created_at timestamp_ntz"
        ),
    )
    assert bag(record_plan(result_df)) == bag(
        [("mart.sales", 1, exported_at, 5, created_at, True)]
    )
    assert len(plans) > 5 and not any("BroadcastExchange" in plan for plan in plans)


def test_incoming_and_outgoing_hub_edges_are_not_cross_joined(spark):
    tables_df = spark.range(-200_000, 200_001).toDF("table_id")
    edges_df = tables_df.selectExpr("greatest(table_id, 0)", "least(table_id, 0)")
    edges_df = edges_df.toDF("table_id", "upstream_id")
    summary_df = summarize_inputs(
        tables_df, edges_df, tables_df.selectExpr("*", "0 AS created_at")
    )
    input_counts = [(1, 200_000), (200_001, 1), (200_002, 200_000)]
    assert bag(summary_df.groupBy("input_count").count()) == bag(input_counts)
    waves_df = assign_dependency_waves(tables_df, edges_df)
    assert bag(waves_df.groupBy("wave").count()) == bag(
        [(0, 200_000), (1, 1), (2, 200_000)]
    )


@pytest.mark.parametrize(
    ("durations", "expected"),
    [([], DEFAULT_SECONDS), ([8], 8), ([8, 8], 8), ([4, 16], 8)],
)
def test_duration_model_handles_minimal_training_data(spark, durations, expected):
    start = datetime(2024, 1, 1)
    training_runs = [
        (n, 1, 100, start, start + timedelta(seconds=seconds), "ok", None, None)
        for n, seconds in enumerate([*durations, -5])
    ]
    columns_df = create_df(spark, [], "table_id bigint")
    model = DurationModel.fit(create_df(spark, training_runs, RUNS_SCHEMA), columns_df)
    new_runs = [
        (n, None, planned_rows, start, *[None] * 4)
        for n, planned_rows in enumerate([None, -1, 0, 2**62])
    ]
    predictions_df = model.predict(create_df(spark, new_runs, RUNS_SCHEMA), columns_df)
    assert [row.predicted_seconds for row in predictions_df.collect()] == [expected] * 4


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in shared_folder(spark)
