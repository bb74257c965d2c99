"""Tests for repeated passage removal against a brute-force sliding-window reference."""

from __future__ import annotations

import random

import pytest

from table_publish.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_words,
    make_document_rows,
    generate_text,
    split_words,
)
from tests.support import bag


def deduplicate_by_brute_force(rows: list[tuple], window: int) -> list[tuple]:
    seen_ngrams, results = set(), {}
    for doc_id, text, _ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed_indices = split_words(text), set()
        for i in range(len(words) - window + 1):
            if (ngram := " ".join(words[i : i + window])) in seen_ngrams:
                removed_indices.update(range(i, i + window))
            seen_ngrams.add(ngram)
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        results.setdefault(
            (doc_id, text), (doc_id, len(words), len(removed_indices), retained_words)
        )
    return [results[row[:2]] for row in rows]


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options: int
) -> None:
    result_rows = remove_repeated_passages(
        create_corpus_df(spark, rows), window, **options
    ).collect()
    actual = [(*row[:3], split_words(row.kept_text)) for row in result_rows]
    assert bag(actual) == bag(deduplicate_by_brute_force(rows, window))
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed)
        for row in result_rows
    )


@pytest.mark.parametrize(
    ("window", "anchor_words", "shard_stretches"),
    [(1, 1, 3), (6, 2, 1000), (6, 3, 2), (9, 9, 1)],
)
def test_small_vocabulary_texts_match_brute_force(
    spark, window, anchor_words, shard_stretches
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("aabAé", k=rng.randrange(90))) for _ in range(80)]
    options = {"anchor_words": anchor_words, "shard_stretches": shard_stretches}
    assert_matches_brute_force(
        spark, make_document_rows(texts + texts[:30]), window, **options
    )


def test_handles_duplicates_high_frequency_passage_and_edge_case_rows(spark):
    passage = generate_text(1, 55)
    original = generate_text(2, 400)
    texts = [
        f"{generate_text(n + 10, n % 30)} {passage}\n{generate_text(-n, n % 7)}"
        for n in range(400)
    ]
    texts += [replace_words(original, n, n) for n in range(8)] + [
        original,
        original.replace(" ", "\t\n"),
    ]
    assert_matches_brute_force(
        spark, make_document_rows(texts[::-1]) + EDGE_CASE_ROWS, 20, shard_stretches=25
    )


def test_preserves_whitespace_in_retained_text(spark):
    texts = ["a b c", " x\n\na  b\tc\ny a b c ", "a b c", "a b"]
    actual = remove_repeated_passages(
        create_corpus_df(spark, make_document_rows(texts)), window=3
    ).orderBy("doc_id")
    assert [(row.kept_text, row.removed) for row in actual.collect()] == [
        ("a b c", []),
        (" x\n\ny ", [(1, 4), (5, 8)]),
        ("", [(0, 3)]),
        ("a b", []),
    ]
