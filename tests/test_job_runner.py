"""Tests for the CLI and configuration of the built-in jobs."""

from __future__ import annotations

import pytest

from table_publish.errors import ConfigurationError
from table_publish.jobs import exports
from table_publish.jobs.__main__ import discover_jobs, main
from table_publish.jobs.planning_sql import LEFTOVER_TABLES
from table_publish.targets.writers import WRITERS_SETTING
from tests.support import assert_matches_sql, settings


def test_job_writes_result_to_output_path(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(["leftover_table_plan", odd_dir, output_path])
    assert_matches_sql(spark.read.parquet(output_path), LEFTOVER_TABLES, odd_dir)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())
    assert "monthly_turnover" not in help_text


def test_session_config_overrides_writer_limit(spark, odd_dir):
    assert len(exports.export_derived_mart(spark, odd_dir).inputFiles()) == 5
    with settings(spark, {WRITERS_SETTING: "7"}):
        assert len(exports.export_derived_mart(spark, odd_dir).inputFiles()) == 7


def test_scheduler_entry_point_respects_writer_limit(spark, odd_dir):
    with settings(spark, {WRITERS_SETTING: "0"}), pytest.raises(
        ConfigurationError, match="at least 1"
    ):
        exports.export_from_arguments(spark, odd_dir)
