"""Tests for the masked language model's gradients, normalisation, training and scoring."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from table_publish.llm.pseudo_likelihood import (
    MaskedModel,
    TrainingConfig,
    build_masked_examples,
    train_masked_model,
)
from table_publish.llm.window_network import (
    CLASSES,
    PADDING_CLASS,
    NetworkShape,
    WindowNetwork,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    make_document_rows,
    generate_text,
    split_words,
)
from tests.support import bag

TRAINING = TrainingConfig(epochs=3, phases=2)


def sentences(seed: int) -> str:
    """Generate synthetic text in which each verb has a fixed subject and object."""
    rng = random.Random(seed)
    return " ".join(f"s{n} v{n} o{n}" for n in rng.choices(range(12), k=40))


@pytest.fixture(scope="module")
def model(spark) -> MaskedModel:
    return train_masked_model(
        create_corpus_df(spark, make_document_rows(list(map(sentences, range(900))))),
        TRAINING,
    )


@pytest.fixture
def network() -> WindowNetwork:
    num_weights = len(WindowNetwork(NetworkShape()).values)
    return WindowNetwork(
        NetworkShape(), np.random.default_rng(0).normal(0, 0.3, num_weights)
    )


def test_class_probabilities_sum_to_one(network):
    contexts = np.tile([3, PADDING_CLASS, 700, 5], (CLASSES, 1))
    total = np.exp(network.log_probabilities(contexts, np.arange(CLASSES)[::-1])).sum()
    assert total == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    contexts = rng.integers(0, 9, (50, 4))
    targets = rng.integers(0, CLASSES, 50)
    gradient = network.gradient(contexts, targets)

    def compute_loss(weights: np.ndarray) -> float:
        perturbed_network = WindowNetwork(network.shape, weights)
        return -perturbed_network.log_probabilities(contexts, targets).sum(dtype=float)

    for i in rng.choice(np.flatnonzero(np.abs(gradient) > 0.3), 200):
        step = np.where(np.arange(len(gradient)) == i, 1e-3, 0)
        loss_delta = compute_loss(network.values + step) - compute_loss(
            network.values - step
        )
        assert loss_delta / 2e-3 == pytest.approx(gradient[i], abs=0.15, rel=0.02)


@pytest.mark.parametrize(
    ("step", "most_bytes"), [("gradient", 1000), ("log_probabilities", 600)]
)
def test_peak_memory_per_example_is_bounded(step, most_bytes):
    network = WindowNetwork.untrained(NetworkShape(), np.ones(CLASSES), 0)
    classes = np.random.default_rng(2).integers(0, CLASSES, (4096, 5), np.int16)
    tracemalloc.start()
    try:
        getattr(network, step)(classes[:, :4], classes[:, 4])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes / len(classes) < most_bytes


@pytest.mark.parametrize(
    "shape", [NetworkShape(), NetworkShape(reach=3, embedding=5, hidden=7)]
)
@pytest.mark.parametrize("count", [4096, 2501])
def test_full_batch_matches_combined_mini_batches(shape, count):
    rng = np.random.default_rng(3)
    network = WindowNetwork(shape, rng.normal(0, 0.3, len(WindowNetwork(shape).values)))
    contexts = rng.integers(
        PADDING_CLASS - 40, PADDING_CLASS + 1, (count, 2 * shape.reach)
    )
    targets = rng.integers(0, CLASSES, count)
    batches = [(contexts[i : i + 50], targets[i : i + 50]) for i in range(0, count, 50)]
    expected_scores = np.concatenate(
        [network.log_probabilities(*batch) for batch in batches]
    )
    expected_gradient = sum(network.gradient(*batch) for batch in batches)
    np.testing.assert_allclose(
        network.log_probabilities(contexts, targets), expected_scores, rtol=1e-6
    )
    np.testing.assert_allclose(
        network.gradient(contexts, targets), expected_gradient, atol=1e-9
    )


def test_unseen_text_has_lower_perplexity_than_shuffled_text(spark, model):
    texts = [sentences(seed) for seed in range(-20, 0)]
    shuffled = [" ".join(random.Random(0).sample(text.split(), 120)) for text in texts]
    scores = (
        model.score(create_corpus_df(spark, make_document_rows(texts + shuffled)))
        .orderBy("doc_id")
        .collect()
    )
    perplexities = [row.pseudo_perplexity for row in scores]
    # A unidirectional model cannot predict a third of the words, so its perplexity would exceed 2.28.
    assert max(perplexities[:20]) < 1.5 and min(perplexities[20:]) > 36


def test_score_is_sum_of_masked_token_log_probabilities(spark, model):
    text = "S1 v1 unknown\no1 s2"
    token_counts = Counter(" ".join(map(sentences, range(900))).split())
    classes = [
        PADDING_CLASS,
        PADDING_CLASS,
        *build_masked_examples(pa.array([text]), model.vocabulary.common, 2)[1],
    ]
    classes += [PADDING_CLASS, PADDING_CLASS]
    network = WindowNetwork(model.shape, model.weights)
    expected = 0.0
    for i, token in enumerate(text.lower().split(), 2):
        context = np.array([classes[i - 2 : i] + classes[i + 1 : i + 3]])
        expected += network.log_probabilities(context, np.array([classes[i]]))[0]
        expected += math.log(
            max(token_counts[token], 1) / model.vocabulary.class_counts[classes[i]]
        )
    scores = (
        model.score(create_corpus_df(spark, make_document_rows(["o5", text, "s7"]), 1))
        .filter("doc_id = 1")
        .first()
    )
    assert scores == pytest.approx((1, 5, expected, math.exp(-expected / 5)), rel=1e-4)


def test_scores_are_independent_of_in_memory_vocabulary_size(spark):
    documents = create_corpus_df(
        spark,
        make_document_rows([generate_text(n, 300) for n in range(30)])
        + EDGE_CASE_ROWS[:-1],
        1,
    )

    def train_and_score(max_tokens: int) -> list[float]:
        model = train_masked_model(
            documents, TrainingConfig(max_tokens=max_tokens, phases=1)
        )
        assert model.other_counts.isEmpty() == (max_tokens > 5_000)
        rows = model.score(documents).orderBy("doc_id", "log_likelihood").collect()
        return [row.log_likelihood for row in rows]

    full_vocabulary_scores = pytest.approx(train_and_score(10_000), rel=1e-9)
    assert (
        train_and_score(0) == full_vocabulary_scores
        and train_and_score(600) == full_vocabulary_scores
    )


@pytest.mark.parametrize("max_tokens", [0, 600])
def test_scores_edge_case_rows_and_counts_out_of_vocabulary_tokens(spark, max_tokens):
    documents = create_corpus_df(spark, EDGE_CASE_ROWS)
    model = train_masked_model(
        documents, replace(TRAINING, max_tokens=max_tokens, epochs=1)
    )
    doc_lengths = [
        (doc_id, len(split_words(text))) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert len(model.vocabulary.known) <= max_tokens
    assert (
        model.vocabulary.class_counts.sum()
        == sum(length for _, length in doc_lengths) + CLASSES // 2
    )
    scores = model.score(documents).collect()
    assert bag(row[:2] for row in scores) == bag(doc_lengths)
    for row in scores:
        assert (
            -math.inf < row.log_likelihood < 0 if row.n_tokens else row[2:] == (0, None)
        )
