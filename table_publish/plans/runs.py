"""Dry-run scheduled exports and analyze the run log for connection usage and overlapping runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from table_publish.functions.parameters import parameter, switch
from table_publish.operators.skew import lookup, with_preceding
from table_publish.sources.sample import decode_samples
from table_publish.targets.base import DEFAULT_WRITERS, Role
from table_publish.targets.dialects import POOLER_OPTION


def target_name() -> Column:
    """Return a run's target as lowercase `schema.table`, or null if either part is not set."""
    qualified_name = F.concat(
        parameter("target_schema"), F.lit("."), parameter("target_table")
    )
    return F.lower(qualified_name).alias("target_name")


def source_mode() -> Column:
    """Return a run's source mode: 'sample', 'latest_partition' or 'whole_table'."""
    return (
        F.when(parameter("sample_data").isNotNull(), "sample")
        .when(switch("max_partition"), "latest_partition")
        .otherwise("whole_table")
        .alias("source_mode")
    )


def plan_runs(runs: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the source mode, load kind, and staging and backup tables each run would use."""
    planned_runs = runs.select(
        "run_id",
        source_mode(),
        parameter("target_schema").alias("schema_name"),
        parameter("target_table").alias("table_name"),
        parameter("db_url").alias("url"),
        switch("debug_mode").alias("debug"),
    )
    join_keys = ["schema_name", "table_name"]
    backups = targets.filter(F.col("table_name").startswith(Role.BACKUP.value)).select(
        "schema_name", _base_name().alias("table_name"), F.lit(True).alias("backed_up")
    )
    existing_targets = targets.join(backups, join_keys, "left").selectExpr(
        *join_keys, "backed_up IS TRUE AS has_backup"
    )
    load_kind_sql = """
        CASE WHEN schema_name IS NULL OR table_name IS NULL OR url IS NULL THEN 'invalid'
             WHEN has_backup IS NOT NULL THEN 'refresh'
             ELSE 'first_load' END
    """

    def when_refresh(value: Column) -> Column:
        return F.when(F.col("load_kind") == "refresh", value)

    def build_table_name(role: Role) -> Column:
        return F.concat("schema_name", F.lit(f".{role.value}"), "table_name")

    return (
        lookup(planned_runs, existing_targets, join_keys, "left")
        .withColumn("load_kind", F.expr(load_kind_sql))
        .select(
            "run_id",
            "source_mode",
            "load_kind",
            when_refresh(build_table_name(Role.STAGING)).alias("staging_table"),
            when_refresh(build_table_name(Role.BACKUP)).alias("backup_table"),
            when_refresh(F.col("has_backup")).alias("backup_exists"),
            when_refresh(F.col("debug")).alias("keep_staging"),
            F.expr(
                f"url || if(contains(url, '?'), '&', '?') || '{POOLER_OPTION}' AS write_url"
            ),
        )
    )


def list_sample_cells(runs: DataFrame) -> DataFrame:
    """Decode each run's inline sample into one row per cell, skipping malformed samples."""
    return (
        decode_samples(runs.select("run_id", "sample_data"), "sample_data")
        .selectExpr("run_id", "names", "posexplode(cells) AS (position, texts)")
        .selectExpr(
            "run_id",
            "position + 1 AS row_no",
            "inline(arrays_zip(names, texts)) AS (column_name, cell_text)",
        )
    )


def plan_recovery(targets: DataFrame) -> DataFrame:
    """Group database tables by target and return the recovery step needed before its next load."""
    is_staging = F.col("table_name").startswith(Role.STAGING.value)
    is_backup = F.col("table_name").startswith(Role.BACKUP.value)
    next_step_sql = """
        CASE WHEN has_staging AND has_backup AND NOT has_main THEN 'restore_backup'
             WHEN has_staging THEN 'drop_staging'
             ELSE 'none' END
    """
    return (
        targets.groupBy("schema_name", _base_name().alias("base_name"))
        .agg(
            F.bool_or(~is_staging & ~is_backup).alias("has_main"),
            F.bool_or(is_backup).alias("has_backup"),
            F.bool_or(is_staging).alias("has_staging"),
        )
        .withColumn("next_step", F.expr(next_step_sql))
    )


def find_overlaps(runs: DataFrame) -> DataFrame:
    """Find runs that started while earlier runs were still writing to the same target.

    Active runs are counted with a running sum over start and end events, avoiding a self-join.
    """
    intervals = _filter_connected_runs(runs).select(
        target_name(), "run_id", "started_at", "ended_at"
    )
    events = _to_start_end_events(intervals.dropna(subset="target_name"))
    running_totals = with_preceding(
        events.drop("started_at"),
        keys=["target_name"],
        order=["instant", "change", "run_id"],
        sums={"clash_count": "change"},
        maxima={"busy_until": "ended_at"},
    )
    overlapping_runs = running_totals.filter("change = 1 AND clash_count > 0")
    return overlapping_runs.select("run_id", "target_name", "clash_count", "busy_until")


def daily_connection_peaks(
    runs: DataFrame,
    connections_per_run: int = DEFAULT_WRITERS,
    max_connections: int = 100,
) -> DataFrame:
    """Compute each day's peak number of concurrent connections, measured at run start times."""
    net_changes = (
        _to_start_end_events(_filter_connected_runs(runs))
        .groupBy("instant")
        .agg(F.sum("change").alias("change"), F.expr("count_if(change = 1) AS starts"))
    )
    start_events = (
        with_preceding(
            net_changes, keys=[], order=["instant"], sums={"active_before": "change"}
        )
        .filter("starts > 0")
        .withColumn(
            "connections",
            (F.col("active_before") + F.col("change")) * connections_per_run,
        )
    )
    return (
        start_events.groupBy(F.col("instant").cast("date").alias("run_day"))
        .agg(
            F.sum("starts").alias("run_count"),
            F.max("connections").alias("peak_connections"),
            F.expr("min(struct(-connections, instant)).instant AS peak_at"),
        )
        .withColumn("over_limit", F.col("peak_connections") > max_connections)
    )


def _base_name() -> Column:
    return F.regexp_replace(
        "table_name", rf"\A({Role.STAGING.value}|{Role.BACKUP.value})", ""
    )


def _filter_connected_runs(runs: DataFrame) -> DataFrame:
    """Keep runs that connected to the database and have a known, positive duration."""
    return runs.filter(
        "ended_at > started_at AND outcome IS DISTINCT FROM 'unreachable'"
    )


def _to_start_end_events(runs: DataFrame) -> DataFrame:
    """Unpivot each run into two events: `change` is 1 at its start `instant` and -1 at its end."""
    return runs.selectExpr(
        "*", "stack(2, started_at, 1, ended_at, -1) AS (instant, change)"
    )
