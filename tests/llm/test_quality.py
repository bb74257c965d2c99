"""Tests for the quality classifier's held-out accuracy and agreement with the discriminant formula."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_publish.jobs.workspace import read_table
from table_publish.llm import jobs
from table_publish.llm.quality import (
    STATISTICS,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    make_document_rows,
    generate_text,
)
from tests.support import bag, data_dir, create_df

LABEL_SCHEMA = "doc_id bigint, quality int"

# The low-quality texts are synthetic.
TEXTS = [
    (
        generate_text(n, 80 + n)
        if n % 2
        else generate_text(n, 80).upper().replace(" ", "!! ")
    )
    for n in range(40)
]


def test_predicts_held_out_labels_without_label_leakage(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    labels = read_table(spark, input_dir, "labels")
    scores = jobs.quality_scores(spark, input_dir)
    held_out = scores.filter("held_out").join(labels, "doc_id").groupBy("quality")
    recalls = held_out.agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    ).collect()
    assert len(recalls) == 2 and all(recall > 0.95 for _, recall in recalls)

    flipped_quality = F.expr("if(held_out, 1 - quality, quality) AS quality")
    flipped_labels = labels.join(scores, "doc_id").select("doc_id", flipped_quality)
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{input_dir}/documents.parquet")
    retrained_scores = dict(
        jobs.quality_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert retrained_scores == pytest.approx(
        dict(scores.select("doc_id", "score").collect())
    )


def test_score_matches_regularised_discriminant_posterior(spark):
    features = np.random.default_rng(0).normal(size=(90, len(STATISTICS)))
    features[:30] = features[:30] * 1.4 + 0.2
    features_by_class = [features[:30], features[30:]]
    pooled_covariance = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in features_by_class
    ) / len(features)

    def compute_weighted_density(samples: np.ndarray) -> np.ndarray:
        blended_covariance = (
            0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_covariance
        )
        covariance = 0.8 * blended_covariance + 0.2 * np.diag(features.var(axis=0))
        deviations = features - samples.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(covariance), deviations
        )
        return (
            len(samples)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    rows = list(enumerate(features.tolist()))
    features_df = create_df(spark, rows, "doc_id long, statistics array<double>")
    labels = create_df(
        spark, [(n, int(n >= 30)) for n in [*range(90), 0, 0]], LABEL_SCHEMA
    )
    model = fit_quality_model(features_df, labels, pooling=0.3, sphering=0.2)
    scores = [
        score
        for (score,) in features_df.select(model.score(F.col("statistics"))).collect()
    ]
    negative_density, positive_density = map(
        compute_weighted_density, features_by_class
    )
    assert scores == pytest.approx(
        positive_density / (positive_density + negative_density)
    )


def test_scoring_and_filtering_agree_on_edge_case_rows_and_invalid_labels(spark):
    rows = make_document_rows(TEXTS) + EDGE_CASE_ROWS
    invalid_labels = [(None, 1), (30, None), (777, 0), (31, 7)]
    labels = create_df(
        spark, [(n, n % 2) for n in range(30)] + invalid_labels, LABEL_SCHEMA
    )
    scores = score_quality(create_corpus_df(spark, rows), labels).collect()
    assert bag(row[:1] for row in scores) == bag(row[:1] for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    assert all(
        row.predicted == row.doc_id % 2 for row in scores if row.doc_id in range(40)
    )
    filtered_df = drop_low_quality(create_corpus_df(spark, rows), labels).select(
        "doc_id"
    )
    assert bag(filtered_df) == bag(row[:1] for row in scores if row.predicted)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(1, 1)], 1.0), ([(0, 0)], 0.0)]
)
def test_class_without_training_examples_is_never_predicted(spark, labels, score):
    scores = score_quality(
        create_corpus_df(spark, make_document_rows(TEXTS)),
        create_df(spark, labels, LABEL_SCHEMA),
    )
    assert {row.score for row in scores.collect()} == {score}
