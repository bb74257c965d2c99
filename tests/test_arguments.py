"""Tests for scheduler arguments and the CLI. The password is a dummy test value."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

import table_publish
from table_publish.errors import ConfigurationError
from table_publish.targets.connection import get_stored_password

UNREACHABLE_DB_ARGS = [
    *("hive_schema=s", "hive_table=t", "postgres_schema=s", "postgres_table=t"),
    *("postgres_jdbc_url=jdbc:derby:memory:absent", "retry_wait_seconds=0"),
]


def test_reads_password_from_credential_store(spark, tmp_path):
    provider = f"localjceks://file{tmp_path}/store.jceks"
    jvm = spark._jvm
    conf = jvm.org.apache.hadoop.conf.Configuration()
    conf.set("hadoop.security.credential.provider.path", provider)
    store = jvm.org.apache.hadoop.security.alias.CredentialProviderFactory.getProviders(
        conf
    )[0]
    password_chars = spark.sparkContext._gateway.new_array(jvm.char, 7)
    password_chars[:] = list("made-up")
    store.createCredentialEntry("db.password", password_chars)
    store.flush()
    assert get_stored_password(spark, provider, "db.password") == "made-up"
    with pytest.raises(ConfigurationError):
        get_stored_password(spark, provider, "other")


def test_cli_loads_into_hive_catalog(tmp_path):
    submit_args = "--master local[2] --conf spark.ui.enabled=false pyspark-shell"
    package_root = str(Path(table_publish.__file__).parents[1])
    result = subprocess.run(
        [
            *(
                sys.executable,
                "-m",
                "table_publish",
                "hive_schema=no",
                "hive_table=such",
            ),
            *("catalog_schema=default", "catalog_table=t", 'sample_data={"id":[1]}'),
            "postgres_types=id: int",
        ],
        cwd=tmp_path,
        env=os.environ
        | {"PYSPARK_SUBMIT_ARGS": submit_args, "PYTHONPATH": package_root},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr
    assert "created default.t in" in result.stderr
