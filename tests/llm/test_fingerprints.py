"""Tests for document fingerprints against the exact Jaccard similarity of shingle sets."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_publish.llm.fingerprints import Fingerprinter, fingerprint_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_words,
    generate_text,
    make_shingles,
)
from tests.support import bag, create_df


def compute_similarities(
    spark, fingerprinter: Fingerprinter, pairs: list[tuple]
) -> list[float]:
    pairs_df = create_df(spark, pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        [fingerprinter.fingerprint(F.col(name)).alias(name) for name in "ab"]
    )
    return [
        value
        for (value,) in fingerprints_df.select(
            fingerprinter.likeness(F.col("a"), F.col("b"))
        ).collect()
    ]


@pytest.mark.parametrize(
    ("bits", "words"), [(1, 400), (2, 30), (4, 30), (4, 3_000), (8, 400)]
)
def test_jaccard_similarity_estimate_is_unbiased(spark, bits, words):
    texts = [generate_text(seed, words) for seed in range(150)]
    pairs = [
        (text, replace_words(text, words * (n % 6) // 30, n))
        for n, text in enumerate(texts)
    ]
    shingle_sets = [[make_shingles(text, 5) for text in pair] for pair in pairs]
    estimates = compute_similarities(spark, Fingerprinter(bits=bits), pairs)
    errors = np.subtract(estimates, [len(a & b) / len(a | b) for a, b in shingle_sets])
    assert abs(errors.mean()) < 0.012 and errors.std() < 0.06


def test_similarity_of_equal_unrelated_and_empty_texts(spark):
    pairs = [
        ("One two", "one\n TWO "),
        (None, " "),
        (None, generate_text(1, 50)),
        ("one", "two"),
    ]
    pairs += [
        (generate_text(seed, 300), generate_text(-seed - 100, 300))
        for seed in range(50)
    ]
    similarities = compute_similarities(spark, Fingerprinter(), pairs)
    assert similarities[:2] == [1, 1] and all(
        0 <= value < 0.1 for value in similarities[2:]
    )


def test_fingerprints_are_independent_of_row_order_and_partitioning(spark):
    fingerprints = fingerprint_documents(
        create_corpus_df(spark, EDGE_CASE_ROWS)
    ).collect()
    assert len(fingerprints) == len(EDGE_CASE_ROWS) and {
        len(row.fingerprint) for row in fingerprints
    } == {256}
    assert bag(
        fingerprint_documents(create_corpus_df(spark, EDGE_CASE_ROWS[::-1], 1))
    ) == bag(fingerprints)


def test_rejects_invalid_bits_and_bins():
    for kwargs in ({"bits": 3}, {"bins": 10}):
        with pytest.raises(ValueError):
            Fingerprinter(**kwargs)
