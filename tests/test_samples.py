"""Tests that compare inline JSON sample parsing with Python's parser. All samples are synthetic."""

from __future__ import annotations

import random

import pytest
from table_publish.jobs.planning import sample_cells
from table_publish.plans.runs import list_sample_cells
from tests.json_samples import reference_cells
from tests.support import bag, data_dir, connect_duckdb

SAMPLES = [
    '{"columns":["col 1","a.b"],"index":["row 1",{"x":[1]}],"data":[["a",1.50],[null,-0]]}',
    ' {"a": ["x|y", "=", "[1]", "null"], "A": [1e3, 1E-2, true, 123456789012345678901234]}\n',
    r'{"з": ["say \"ok\"", "\\", "😀\u0000", "\/ 12: true"]}',
    '{"columns":["a"],"other":["b"]}',
    '{"columns":["a","b"],"data":[]}',
    '{"columns":[],"data":[[]]}',
    '{"columns":["a"],"data":[[1]],"data":[[2]]}',
    '{"":[""],"end":[null]}',
    '{"a":["' + "long \\n" * 20_000 + '"]}',
    "{}",
]
BROKEN_SAMPLES = [
    *(
        None,
        "",
        "EMPTY",
        "[]",
        '[{"a":[1]}]',
        '"a"',
        '{"a":[1]',
        '{"a":["x',
        '{"a":[1],}',
    ),
    *('{"a":[1]} x', '{"a":[1]},{"end":null}]', '{"a":[1]}{"b":[1]}', '{"a":[1]}, "x'),
    *("{'a':[1]}", "{1:[1]}", '{"a":[01]}', '{"a":[1.]}', '{"a":[NaN]}', '{"a":[-]}'),
    *('{"a":["\t"]}', '{"a":["\\x"]}', '{"a":["=\\12]}', '{"a":[truefalse]}'),
    *(
        '{"a":[1],"a":[2]}',
        r'{"a":[1],"a":[2]}',
        '{"a":[1],"b":[]}',
        '{"a":[],"b":[1]}',
    ),
    *(
        '{"a":1}',
        '{"a":"[1]"}',
        '{"a":null}',
        '{"a":[1],"b":null}',
        '{"a":[[1]]}',
        '{"a":[{}]}',
    ),
    '{"columns":["a","a"],"data":[[1,2]]}',
    '{"columns":[1],"data":[[1]]}',
    '{"columns":[null],"data":[[1]]}',
    '{"columns":null,"data":[[1]]}',
    '{"columns":["a"],"data":[1]}',
    '{"columns":["a"],"data":[[1],null]}',
    '{"columns":["a"],"data":[[1],[1,2]]}',
]


def assert_decoding_matches_reference(spark, samples: list[str | None]) -> None:
    runs_df = spark.createDataFrame(
        list(enumerate(samples)), "run_id bigint, sample_data string"
    )
    expected = [cell for run in enumerate(samples) for cell in reference_cells(*run)]
    assert bag(list_sample_cells(runs_df)) == bag(expected)


def test_valid_and_malformed_samples_match_reference(spark):
    assert not any(reference_cells(0, text) for text in BROKEN_SAMPLES)
    assert_decoding_matches_reference(spark, SAMPLES + BROKEN_SAMPLES)


def test_fuzzed_samples_match_reference(spark):
    rng, samples = random.Random(3), []
    tokens = [*'{}[]",:\\ 0-.e=|', "", "null", "true", '"x"', "[1]"]
    for _ in range(5_000):
        text = rng.choice([SAMPLES[0], SAMPLES[1], SAMPLES[3], SAMPLES[6]])
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text))
            text = (
                text[:position]
                + rng.choice(tokens)
                + text[position + rng.randint(0, 2) :]
            )
        samples.append(text)
    assert_decoding_matches_reference(spark, samples)


def test_run_log_samples_match_reference(spark):
    input_dir = data_dir("sf0.01")
    runs = (
        connect_duckdb(input_dir)
        .sql("SELECT run_id, sample_data FROM export_runs")
        .fetchall()
    )
    expected = [cell for run in runs for cell in reference_cells(*run)]
    assert bag(sample_cells(spark, input_dir)) == bag(expected)
