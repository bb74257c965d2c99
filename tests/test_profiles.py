"""Tests for profiling, sampling and checksums on small tables with edge-case rows."""

from __future__ import annotations

import pytest

from table_publish.errors import ConfigurationError
from table_publish.operators.compare import fingerprint
from table_publish.operators.profile import (
    profile_columns,
    compute_split_bounds,
    suggest_types,
)
from table_publish.operators.sampling import sample_by_key
from tests.support import bag, create_df


def test_profile_counts_empty_strings_and_measures_length_in_characters(spark):
    rows = [
        ("", None, [1]),
        ("😀😀", None, [1]),
        ("a", None, []),
        ("A", None, None),
    ] * 2
    result_df = profile_columns(
        create_df(spark, rows, "`a.b` string, none string, list array<int>")
    )
    expected = [("a.b", 8, 0, 2, 4), ("none", 8, 8, None, 0), ("list", 8, 2, None, 2)]
    assert bag(result_df) == bag(expected)


def test_split_bounds_preserve_precision_and_allow_duplicates(spark):
    ids = [2**63 - 1] * 7 + [2**53 + 1] * 3 + [None] * 20
    df = create_df(spark, [(value, None) for value in ids], "id bigint, none bigint")
    id_bounds = [("id", 1, 2**53 + 1), ("id", 2, 2**63 - 1), ("id", 3, 2**63 - 1)]
    null_bounds = [("none", bound_no, None) for bound_no in (1, 2, 3)]
    assert bag(compute_split_bounds(df, ["id", "none"], 4)) == bag(
        id_bounds + null_bounds
    )


def test_type_is_suggested_only_if_all_values_round_trip(spark):
    rows = [("0", "1", "0001-01-01", "7", None), ("-7", "2147483648", None, "07", None)]
    result_df = suggest_types(
        create_df(spark, rows, "a string, b string, c string, d string, e string")
    )
    suggested_types = [row.suggested_type for row in result_df.collect()]
    assert suggested_types == ["int", "bigint", "date", "text", "text"]
    assert suggest_types(spark.range(1)).isEmpty()


def test_sample_by_key_is_consistent_across_tables(spark):
    sampled_keys = {
        key for (key,) in sample_by_key(spark.range(2_000), "id", 0.1).collect()
    }
    other_rows = [(str(key),) for key in range(0, 2_000, 2)] * 2 + [(None,)]
    sample_df = sample_by_key(create_df(spark, other_rows, "id string"), "id", 0.1)
    assert 150 < len(sampled_keys) < 250
    assert bag(sample_df) == bag(
        row for row in other_rows[:-1] if int(row[0]) in sampled_keys
    )
    with pytest.raises(ConfigurationError):
        sample_by_key(spark.range(1), "id", 10)


def test_fingerprint_ignores_row_order_but_detects_content_changes(spark):
    tables = {
        "first": [("a", None), ("b", "")],
        "reordered": [("b", ""), ("a", None)],
        "null moved": [(None, "a"), ("b", "")],
        "text moved": [("a", None), ("", "b")],
        "values exchanged": [("a", ""), ("b", None)],
        "one row twice": [("a", None)] * 2,
        "the other twice": [("b", "")] * 2,
    }
    fingerprints = {
        name: fingerprint(create_df(spark, rows, "x string, y string")).first()
        for name, rows in tables.items()
    }
    assert fingerprints.pop("reordered") == fingerprints["first"]
    assert len(set(fingerprints.values())) == len(fingerprints)
