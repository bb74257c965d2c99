"""Invariant checks for jobs with approximate results or implementation-defined formatting."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from table_publish.jobs import audits, exports, planning, type_maps
from table_publish.jobs.workspace import read_table
from tests.support import bag, data_dir, connect_duckdb


def column_values(input_dir: str, table: str, col_name: str) -> list:
    return pq.read_table(f"{input_dir}/{table}.parquet", columns=[col_name])[
        col_name
    ].to_pylist()


def test_all_text_mapping_round_trips(spark, odd_dir):
    source_df = read_table(spark, odd_dir, "company_features")
    text_df = type_maps.type_map_all_text(spark, odd_dir)
    assert {type_name for _, type_name in text_df.dtypes} == {"string"}
    restored_df = text_df.selectExpr(
        *(f"cast({name} AS {type_name})" for name, type_name in source_df.dtypes)
    )
    assert bag(restored_df) == bag(source_df)
    is_malformed = r"avg_balance NOT RLIKE '^-?\\d+\\.\\d{18}$' OR credit_limit NOT RLIKE '^-?\\d+$'"
    assert text_df.filter(is_malformed).isEmpty()


def test_profile_is_exact_except_for_distinct_count(spark):
    input_dir = data_dir("sf0.01")
    profile = audits.source_profile_approx(spark, input_dir).collect()
    assert [row.column_name for row in profile] == read_table(
        spark, input_dir, "postings"
    ).columns
    for row in profile:
        values = column_values(input_dir, "postings", row.column_name)
        distinct = set(values) - {None}
        max_length = max(
            (len(value) for value in distinct if isinstance(value, str)), default=None
        )
        assert row[1:4] == (len(values), values.count(None), max_length)
        assert abs(row.distinct_estimate - len(distinct)) <= max(
            2, 0.05 * len(distinct)
        )


def test_split_bounds_are_existing_values_near_target_quantiles(spark):
    input_dir = data_dir("sf0.1")
    bounds = audits.split_bounds_approx(spark, input_dir).collect()
    assert len(bounds) == 8
    for col_name, bound_no, bound in bounds:
        values = sorted(
            v for v in column_values(input_dir, "postings", col_name) if v is not None
        )
        lower_rank = bisect_left(values, bound)
        upper_rank = bisect_right(values, bound)
        assert lower_rank < upper_rank
        assert lower_rank <= (bound_no / 5 + 0.01) * len(values)
        assert upper_rank >= (bound_no / 5 - 0.01) * len(values)


def test_sample_keeps_all_rows_per_company_and_is_deterministic(spark):
    input_dir = data_dir("sf0.01")
    posting_counts = Counter(column_values(input_dir, "postings", "inn"))
    account_counts = Counter(column_values(input_dir, "account_months", "inn"))
    company_count = len((posting_counts.keys() | account_counts.keys()) - {None})
    sampled_rows = exports.export_test_sample(spark, input_dir).collect()
    assert abs(len(sampled_rows) - company_count / 10) <= 1 + 1.2 * math.sqrt(
        company_count
    )
    assert all(
        row[1:] == (posting_counts[row.inn], account_counts[row.inn])
        for row in sampled_rows
    )
    assert None not in {row.inn for row in sampled_rows}
    assert bag(exports.export_test_sample(spark, input_dir)) == bag(sampled_rows)


def test_duration_model_halves_median_baseline_error_on_holdout_runs(spark):
    input_dir = data_dir("sf0.01")
    predicted = dict(planning.export_duration_model(spark, input_dir).collect())
    runs = connect_duckdb(input_dir).sql(f"""
        SELECT run_id, started_at >= TIMESTAMP '{planning.FORECAST_FROM}' AS is_later,
               if(outcome = 'ok' AND ended_at > started_at, epoch(ended_at - started_at), NULL)
        FROM export_runs
        """)
    holdout = {
        run_id: seconds for run_id, is_holdout, seconds in runs.fetchall() if is_holdout
    }
    train_median = np.median(
        [s for _, is_holdout, s in runs.fetchall() if s and not is_holdout]
    )

    def mean_abs_log_error(predict) -> float:
        return np.mean(
            [
                abs(math.log(predict(run_id) / actual))
                for run_id, actual in holdout.items()
                if actual
            ]
        )

    assert predicted.keys() == holdout.keys()
    assert all(0 < seconds < math.inf for seconds in predicted.values())
    assert (
        mean_abs_log_error(predicted.get)
        <= mean_abs_log_error(lambda run_id: train_median) / 2
    )
    assert dict(planning.export_duration_model(spark, input_dir).collect()) == predicted
