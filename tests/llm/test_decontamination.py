"""Tests for benchmark decontamination against brute-force alignment of all document-item pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from table_publish.llm.alignment import (
    Slices,
    local_alignment_scores,
    score_upper_bounds,
)
from table_publish.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_words,
    make_document_rows,
    generate_text,
)
from tests.support import bag, create_df

ITEM_SCHEMA = "item_id int, text string"
ITEMS = [generate_text(100 + n, 15 + 9 * n) for n in range(5)]


def smith_waterman(first: list, second: list) -> int:
    best_score, row = 0, [0] * (len(second) + 1)
    for word in first:
        prev_row, row = row, [0]
        for i, other_word in enumerate(second):
            diagonal_score = prev_row[i] + (2 if word == other_word else -1)
            row.append(max(0, diagonal_score, prev_row[i + 1] - 1, row[-1] - 1))
        best_score = max(best_score, *row)
    return best_score


def leaks_by_brute_force(text: str, items: list[str] = ITEMS) -> list[tuple]:
    leaks = []
    for item_id, item in enumerate(items):
        words = item.split()
        score = smith_waterman(words, re.findall(r"[^\W_]+", text.lower()))
        if score >= min(len(words), 26):
            leaks.append((item_id, score, score / (2 * len(words))))
    return leaks


def all_leaks_by_brute_force(texts: list[str], items: list[str]) -> list[tuple]:
    leaks_per_doc = (leaks_by_brute_force(text, items) for text in texts)
    return [
        (doc_id, *leak) for doc_id, leaks in enumerate(leaks_per_doc) for leak in leaks
    ]


def make_obfuscated_variants(item: str) -> list[str]:
    words = item.split()
    return [
        item,
        "“" + item.upper().replace(" ", ",\n— ") + "”",
        replace_words(item, len(words) // 5, 1),
        " ".join(word for i, word in enumerate(words) if i % 6 != 5),
        " ".join(
            f"{word} indeed" if i % 5 == 4 else word for i, word in enumerate(words)
        ),
        " ".join(words[len(words) // 3 :] + words[: len(words) // 3]),
    ]


def test_batched_alignment_matches_smith_waterman():
    rng = random.Random(2)
    batches = [
        [rng.choices(range(4), k=rng.randrange(25)) for _ in range(200)]
        for _ in range(2)
    ]

    def to_slices(sequences: list[list]) -> Slices:
        sizes = np.array([len(sequence) for sequence in sequences])
        return Slices(np.array(sum(sequences, [])), np.cumsum(sizes) - sizes, sizes)

    assert local_alignment_scores(*map(to_slices, batches)).tolist() == list(
        map(smith_waterman, *batches)
    )


@pytest.mark.parametrize("block_bytes", [300, 2**20])
def test_detects_obfuscated_copies_and_ignores_clean_documents(spark, block_bytes):
    leaks = [
        variant for item in ITEMS for variant in make_obfuscated_variants(item)
    ] + [f"{ITEMS[1]} {ITEMS[0]} " * 3]
    clean_texts = ["", " ".join(ITEMS[4].split()[:6])] + [
        generate_text(n, 200) for n in range(20)
    ]
    texts = [
        f"{generate_text(n, 60)} {snippet} {generate_text(-n, n)}"
        for n, snippet in enumerate(leaks + clean_texts)
    ]
    benchmark = create_df(
        spark, [*enumerate(ITEMS), (0, ITEMS[0]), (8, None), (9, "e")], ITEM_SCHEMA
    )
    actual = find_leaks(
        create_corpus_df(spark, make_document_rows(texts)),
        benchmark,
        LeakRule(block_bytes=block_bytes),
    )
    expected = [
        (n, *leak)
        for n, text in enumerate(texts)
        for leak in leaks_by_brute_force(text)
    ]
    assert bag(actual) == bag(expected)
    assert {doc_id for doc_id, *_ in expected} == set(range(len(leaks)))


def test_detects_high_frequency_item_among_edge_case_rows(spark):
    halves = ITEMS[0].split()[:7], ITEMS[0].split()[8:]
    clean_rows = [
        (500 + n, " ".join(half), "a") for n, half in enumerate(halves)
    ] + EDGE_CASE_ROWS
    documents = create_corpus_df(
        spark, make_document_rows([ITEMS[0]] * 300 + [ITEMS[1]]) + clean_rows, 1
    )
    benchmark = create_df(spark, [(None, ITEMS[0]), (1, ITEMS[1])], ITEM_SCHEMA)
    assert bag(drop_contaminated(documents, benchmark, LeakRule(block_bytes=1))) == bag(
        clean_rows
    )


@pytest.mark.parametrize("items", [[], [(1, "?!")]])
def test_benchmark_without_words_yields_no_leaks(spark, items):
    assert not find_leaks(
        create_corpus_df(spark, EDGE_CASE_ROWS), create_df(spark, items, ITEM_SCHEMA)
    ).collect()


@pytest.mark.parametrize("block_bytes", [2_000, 2**20])
@pytest.mark.parametrize(("words", "leaking"), [(8, {1}), (14, {0, 1})])
def test_shared_boilerplate_uses_standard_leak_threshold(
    spark, block_bytes, words, leaking
):
    instruction = generate_text(1, words)
    items = [f"{instruction} {generate_text(n + 2, 20)}" for n in range(100)]
    texts = [instruction, items[7]]
    rule = LeakRule(block_bytes=block_bytes)
    benchmark = create_df(spark, list(enumerate(items)), ITEM_SCHEMA)
    actual = find_leaks(
        create_corpus_df(spark, make_document_rows(texts)), benchmark, rule
    ).collect()
    assert {row.doc_id for row in actual} == leaking and (
        1,
        7,
        2 * (words + 20),
        1,
    ) in actual
    assert bag(actual) == bag(all_leaks_by_brute_force(texts, items))


def test_short_items_require_full_match_and_ignore_chance_matches(spark):
    # The benchmark items are synthetic.
    items = [
        "zorvex quillon",
        "blen draskit e vorl",
        "e i",
        "三只蓝色的猫一共吃了多少条小鱼",
    ]
    copies = ["Zorvex, quillon!", items[1], items[2], f"问：{items[3]}？"]
    near_misses = ["quillon zorvex", "blen draskit e", "blen draskit o e vorl"]
    rows = make_document_rows(
        [
            f"{generate_text(n, 4_000)} {text} o"
            for n, text in enumerate(copies + near_misses)
        ]
    )
    documents = create_corpus_df(spark, rows)
    benchmark = create_df(spark, list(enumerate(items)), ITEM_SCHEMA)
    assert bag(find_leaks(documents, benchmark)) == bag(
        [(0, 0, 4, 1), (1, 1, 8, 1), (3, 3, 2, 1)]
    )
    assert bag(drop_contaminated(documents, benchmark)) == bag([rows[2], *rows[4:]])


def test_shared_passage_matches_every_item_containing_it(spark):
    passage = generate_text(1, 200)
    problem_template = f"{generate_text(2, 15)} {{}} {generate_text(3, 15)}"
    items = [f"{passage} {generate_text(10 + n, 15)}" for n in range(25)]
    items += [f"{generate_text(40 + n, 5 + n)} {passage}" for n in range(5)]
    items += [problem_template.format(f"name{n}") for n in range(25)]
    embedded_variant = (
        f"{generate_text(4, 50)} {replace_words(passage, 20, 0)} {generate_text(5, 50)}"
    )
    rows = make_document_rows(
        [
            passage,
            embedded_variant,
            problem_template.format("nobody"),
            items[-1],
            generate_text(6, 80),
        ]
    )
    documents = create_corpus_df(spark, rows)
    benchmark = create_df(spark, list(enumerate(items)), ITEM_SCHEMA)
    expected = all_leaks_by_brute_force([text for _, text, _ in rows], items)
    assert (
        bag(find_leaks(documents, benchmark)) == bag(expected) and len(expected) == 110
    )
    assert bag(drop_contaminated(documents, benchmark)) == bag(rows[-1:])


def test_reports_each_leak_once_when_hits_exceed_task_capacity(spark):
    passage = generate_text(1, 60)
    benchmark = create_df(
        spark, [(n, f"{passage} question{n}") for n in range(300)], ITEM_SCHEMA
    )
    actual = find_leaks(
        create_corpus_df(spark, make_document_rows([passage] * 100), 1), benchmark
    )
    assert bag(actual) == bag(
        (n, item_id, 120, 60 / 61) for n in range(100) for item_id in range(300)
    )


def test_shared_prefix_scores_match_reference_and_respect_upper_bounds():
    rng = np.random.default_rng(3)
    items = rng.integers(0, 9, (300, 12))
    passages = rng.integers(0, 6, (3, 10))
    items[:200, :6], passage_indices = items[0, :6], rng.integers(0, 3, 300)
    scores = local_alignment_scores(
        Slices(items.ravel(), np.arange(300) * 12, np.full(300, 12)),
        Slices(passages.ravel(), passage_indices * 10, np.full(300, 10)),
    )
    assert scores.tolist() == list(
        map(smith_waterman, items, passages[passage_indices])
    )
    is_in_passage = np.concatenate(list(map(np.isin, items, passages[passage_indices])))
    assert (scores <= score_upper_bounds(is_in_passage, np.arange(301) * 12)).all()
