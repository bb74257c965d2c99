"""Tests that compare random load sequences on all target types with an in-memory model."""

from __future__ import annotations

import random

import pytest

from table_publish import Role, publish, replace_values, restore, upsert
from table_publish.errors import ConversionError
from tests.support import bag, create_df

SCHEMA = "id bigint, mon string"
MONTHS = ["a", "b ", "c/%41", "", None]
LOAD_OPERATIONS = [
    "publish",
    "publish",
    "replace",
    "replace",
    "replace",
    "upsert",
    "restore",
    "fail",
]


def test_target_and_backup_match_reference_model_after_random_loads(spark, make_target):
    rng = random.Random(1)
    target = make_target(partition_by="mon")
    expected_main, expected_backup = None, None
    for operation in [
        "publish",
        "publish",
        *rng.sample(LOAD_OPERATIONS, len(LOAD_OPERATIONS)),
    ]:
        rows = [
            (key, rng.choice(MONTHS)) for key in rng.sample(range(9), rng.randrange(6))
        ]
        source_df = create_df(spark, rows, SCHEMA)
        if operation == "publish":
            publish(source_df, target, keep_staging=rng.random() < 0.5)
            expected_main, expected_backup = rows, expected_main
        elif operation == "replace":
            months = rng.sample(MONTHS[:-1], rng.randint(1, 3))
            replace_values(source_df, target, "mon", months)
            expected_main = [row for row in expected_main if row[1] not in months]
            expected_main += [row for row in rows if row[1] in months]
        elif operation == "upsert":
            upsert(source_df, target, make_target("rejects"), ["id"])
            expected_main, expected_backup = [
                row for row in expected_main if row[0] not in dict(rows)
            ] + rows, expected_main
        elif operation == "restore":
            restore(target)
            expected_main = expected_backup
        else:
            with pytest.raises(ConversionError):
                publish(create_df(spark, [("x", "a")], "id string, mon string"), target)
        assert bag(target.read()) == bag(expected_main), operation
        assert expected_backup is None or bag(target.read(Role.BACKUP)) == bag(
            expected_backup
        ), operation
