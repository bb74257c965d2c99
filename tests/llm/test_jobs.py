"""Tests for jobs against their reference SQL, and for jobs and the pipeline on edge-case inputs."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

import corpus_pipeline
from table_publish.concurrency import run_concurrently
from table_publish.jobs.workspace import read_table
from table_publish.llm import jobs, jobs_sql
from table_publish.llm.near_duplicates import group_near_duplicates
from table_publish.llm.repeated_passages import remove_repeated_passages
from table_publish.llm.token_files import read_token_files
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_words,
    make_document_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_matches_sql,
    bag,
    data_dir,
    get_executed_plan,
    create_df,
)

NATIVE_JOBS = [jobs.source_mix, jobs.license_report, jobs.personal_data_report]
JOBS = [
    *NATIVE_JOBS,
    jobs.quality_scores,
    jobs.repeated_passages,
    jobs.language_model_scores,
    jobs.token_stream,
    jobs.near_duplicate_groups,
]

ITEM = generate_text(500, 30)


def write_tables(
    output_dir: Path, documents: DataFrame, labels: list, items: list
) -> str:
    spark = documents.sparkSession
    with_clashing_columns(documents).write.parquet(f"{output_dir}/documents.parquet")
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    create_df(spark, items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.mark.parametrize(
    ("job", "sql", "unstated"),
    [
        (jobs.repeated_passages, jobs_sql.REMAINING_WORDS, []),
        (jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS, []),
        (
            jobs.personal_data_report,
            jobs_sql.BASE_MENTIONS,
            ["spans", "sanitised_sha256"],
        ),
    ],
    ids=["repeated_passages", "near_duplicate_groups", "personal_data_report"],
)
def test_job_matches_reference_sql(spark, job, sql, unstated):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(job(spark, input_dir).drop(*unstated), sql, input_dir)


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS[:3], EDGE_CASE_ROWS], ids=["empty", "wordless", "odd"]
)
def test_jobs_return_one_row_per_document(spark, tmp_path, rows):
    input_dir = write_tables(
        tmp_path, create_corpus_df(spark, rows), [], [(1, ITEM)] if rows else []
    )
    results = run_concurrently(
        spark, lambda job: job(spark, input_dir).toArrow().select([0]), JOBS
    )
    assert list(map(bag, results)) == [bag(row[:1] for row in rows)] * len(JOBS)
    assert not jobs.benchmark_leaks(spark, input_dir).collect()
    index = corpus_pipeline.run(spark, input_dir).select("doc_id").collect()
    assert set(index) <= {row[:1] for row in rows} and bool(index) == (
        rows == EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=lambda job: job.__name__)
def test_native_jobs_use_no_python_udfs(spark, job):
    plan = get_executed_plan(job(spark, data_dir("sf0.001")))
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def test_task_retries_do_not_change_results(spark):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("this executor is lost")

    documents = create_corpus_df(
        spark, make_document_rows([generate_text(n % 20, 60) for n in range(30)]), 2
    )
    flaky_df = documents.mapInArrow(fail_on_first_attempt, documents.schema)

    def assert_retry_safe(operator) -> None:
        retried_df, baseline_df = (
            operator(df).drop("folder", "removed") for df in (flaky_df, documents)
        )
        assert bag(retried_df) == bag(baseline_df)

    operators = [group_near_duplicates, remove_repeated_passages, jobs.stored_as_tokens]
    run_concurrently(spark, assert_retry_safe, operators)


def test_pipeline_applies_every_stage(spark, tmp_path):
    high_quality_texts = [generate_text(n, 200 + n) for n in range(30)]
    # The low-quality texts are synthetic.
    low_quality_texts = [
        generate_text(n, 200).upper().replace(" ", "$$$ ") for n in range(30, 40)
    ]
    contaminated_text = (
        f"{generate_text(41, 100)} {replace_words(ITEM, 3, 0)} {generate_text(42, 90)}"
    )
    texts_to_drop = [
        high_quality_texts[0],
        replace_words(high_quality_texts[1], 1, 0),
        contaminated_text,
    ]
    rows = [
        (n, text, "ab"[n % 2])
        for n, text, _ in make_document_rows(
            high_quality_texts + low_quality_texts + texts_to_drop
        )
    ]
    labels = [(n, int(n not in range(30, 40))) for n in [*range(0, 40, 2), 41, 42]]
    input_dir = write_tables(
        tmp_path, create_corpus_df(spark, rows), labels, [(1, ITEM)]
    )

    documents, doc_ids_by_stage = read_table(spark, input_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, documents, input_dir).write.parquet(f"{tmp_path}/{name}")
        assert spark.read.parquet(f"{tmp_path}/{name}").schema == documents.schema
        documents = spark.read.parquet(f"{tmp_path}/{name}")
        doc_ids_by_stage.append(sorted(row.doc_id for row in documents.collect()))
    assert doc_ids_by_stage[:3] == [
        [*range(30), 40, 41, 42],
        [*range(30), 42],
        [*range(30)],
    ]
    assert dict(documents.groupBy("source").agg({"doc_id": "count"}).collect()) == {
        "a": 10,
        "b": 20,
    }

    index = corpus_pipeline.run(spark, input_dir).orderBy("start").collect()
    assert [row.doc_id for row in index] == doc_ids_by_stage[3]
    assert read_token_files(spark, index[0].folder).count() == 30
