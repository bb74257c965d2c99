"""Planning and audit jobs for scheduled exports, based on warehouse metadata and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from table_publish.jobs.workspace import read_table
from table_publish.plans import lineage, overrides, partitions, preflight, runs
from table_publish.plans.durations import DurationModel

# The duration model is trained on runs before this cutoff and predicts the remaining runs.
FORECAST_FROM = "2024-12-01 00:00:00"


def override_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each type override entry in each run takes effect."""
    return overrides.audit_overrides(
        *_read_tables(spark, data_dir, "export_runs", "source_columns")
    )


def target_type_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the column type list that each run would use to create its target."""
    return overrides.planned_type_lists(
        *_read_tables(spark, data_dir, "export_runs", "source_columns")
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schema drift that would make a refresh by position fail or misalign columns."""
    inputs = _read_tables(
        spark, data_dir, "export_runs", "source_columns", "target_tables"
    )
    return overrides.find_schema_drift(*inputs)


def sample_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's inline sample data into the string cell values it would publish."""
    return runs.list_sample_cells(read_table(spark, data_dir, "export_runs"))


def partition_spec_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each partition spec into its keys and decoded values."""
    return partitions.parse_partition_specs(
        read_table(spark, data_dir, "source_partitions")
    )


def latest_partition_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the partition of each table that a latest-partition export by name would select."""
    inputs = _read_tables(spark, data_dir, "source_tables", "source_partitions")
    return partitions.plan_latest_partitions(*inputs)


def latest_partition_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tables whose lexicographically greatest partition is not the latest by value."""
    return partitions.audit_partition_order(
        read_table(spark, data_dir, "source_partitions")
    )


def export_run_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run every scheduled export against the target database's list of tables."""
    return runs.plan_runs(
        *_read_tables(spark, data_dir, "export_runs", "target_tables")
    )


def export_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation errors that scheduled runs would hit, so they can be fixed in advance."""
    names = (
        "export_runs",
        "source_tables",
        "source_columns",
        "source_partitions",
        "target_tables",
    )
    return preflight.find_refused_runs(*_read_tables(spark, data_dir, *names))


def leftover_table_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staging tables left by interrupted or debug runs and plan each target's recovery."""
    return runs.plan_recovery(read_table(spark, data_dir, "target_tables"))


def overlapping_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that shared their staging and backup tables with a run still in progress."""
    return runs.find_overlaps(read_table(spark, data_dir, "export_runs"))


def connection_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily peak database connections, at 5 per run, with the limit of 100."""
    return runs.daily_connection_peaks(read_table(spark, data_dir, "export_runs"))


def export_order_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort warehouse tables topologically into waves, each after all its upstream dependencies."""
    return lineage.assign_dependency_waves(
        *_read_tables(spark, data_dir, "source_tables", "table_lineage")
    )


def stale_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag targets with an upstream partition created after their last successful export."""
    inputs = _read_tables(
        spark, data_dir, "export_runs", "table_lineage", "source_partitions"
    )
    return lineage.find_stale_targets(*inputs)


def export_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict December's run durations in seconds from earlier runs, to plan load windows."""
    all_runs, source_columns = _read_tables(
        spark, data_dir, "export_runs", "source_columns"
    )
    train_filter = f"started_at < TIMESTAMP_NTZ '{FORECAST_FROM}'"
    model = DurationModel.fit(all_runs.filter(train_filter), source_columns)
    return model.predict(
        all_runs.filter(f"NOT {train_filter}").drop("ended_at", "outcome"),
        source_columns,
    )


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
