"""Tests for PII redaction. All addresses, numbers and names are fictitious."""

from __future__ import annotations

import math
import random
import re

import pytest

from table_publish.llm import personal_data
from table_publish.llm.personal_data import (
    RedactionPolicy,
    entity_type_from_phrases,
    find_revealing_terms,
    sanitise,
)
from table_publish.operators import skew
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    make_document_rows,
    generate_text,
)
from tests.support import bag

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits[::-1])
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def reference_mentions(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind in PATTERNS
        for match in re.finditer(PATTERNS[kind], text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_detected_spans_match_reference_regexes(spark):
    rng = random.Random(5)
    fragments = [
        *"a.@+-_ ()07é\n\U0001f600",
        "x@y.z",
        "1.2.",
        "255.",
        "0256",
        "00255",
        "+1 (555) ",
    ]
    fragments += ["4111 1111 1111 1111", "0000000"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3_000)]
    actual = sanitise(
        create_corpus_df(spark, make_document_rows(texts)),
        RedactionPolicy(max_disclosure=1),
    ).collect()
    spans = [
        (row.doc_id, span.kind, span.start, span.end)
        for row in actual
        for span in row.spans
    ]
    expected = [
        (n, *span) for n, text in enumerate(texts) for span in reference_mentions(text)
    ]
    assert bag(spans) == bag(expected)
    assert {kind for _, kind, _, _ in spans} == PATTERNS.keys()
    for row in actual:
        redacted_offsets = {
            i for span in row.spans for i in range(span.start, span.end)
        }
        remaining_text = "".join(
            char
            for i, char in enumerate(texts[row.doc_id])
            if i not in redacted_offsets
        )
        assert re.sub(r"\[[A-Z]+\]", "", row.sanitised_text) == remaining_text


def test_generalises_or_removes_revealing_terms(spark):
    texts = [
        "ask Marigold at Zzyzx by ann@example.org",
        "ANN@example.org is marigold of ZZYZX, rarely",
        "\U0001f600 Marigold, or marigold@example.net",
        *(f"ask at the market by or is of {generate_text(n, 200)}" for n in range(60)),
    ]
    documents = create_corpus_df(spark, make_document_rows(texts))
    policy = RedactionPolicy(max_disclosure=0.85)
    total_term_count = sum(len(re.findall(r"[^\W\d_]+", text)) for text in texts)
    assert sorted(find_revealing_terms(documents, policy).collect()) == [
        (
            "marigold",
            pytest.approx(1 - math.log(2 / 4) / math.log(10 / total_term_count)),
            "mar*",
        ),
        ("zzyzx", 1, "[REMOVED]"),
    ]
    actual = [
        row.sanitised_text
        for row in sanitise(documents, policy).orderBy("doc_id").collect()
    ]
    assert actual == [
        "ask mar* at [REMOVED] by [EMAIL]",
        "[EMAIL] is mar* of [REMOVED], rarely",
        "\U0001f600 mar*, or [EMAIL]",
        *texts[3:],
    ]


def test_counts_cooccurrences_within_a_document_but_ignores_duplicate_rows(spark):
    filler = " and" * 10
    texts = [
        f"Zzyzx ann@example.org{filler} " * 3,
        "Quillon bob@example.org",
        filler * 100,
    ]
    documents = create_corpus_df(
        spark, make_document_rows(texts) + make_document_rows(texts)[1:2]
    )
    assert find_revealing_terms(documents).collect() == [("zzyzx", 1, "[REMOVED]")]
    actual = [
        row.sanitised_text for row in sanitise(documents).orderBy("doc_id").collect()
    ]
    assert actual == [
        f"[REMOVED] [EMAIL]{filler} " * 3,
        *["Quillon [EMAIL]"] * 2,
        texts[2],
    ]


def test_redacts_custom_phrases_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr("table_publish.llm.personal_data._BROADCAST_BYTES", 0)
    texts = [
        "Blue (Pox) needs zorvex",
        "zorvex for blue (pox)",
        "needs for ablue (pox)",
    ]
    policy = RedactionPolicy(
        kinds=[entity_type_from_phrases("illness", ["blue (pox)"])]
    )
    actual = (
        sanitise(create_corpus_df(spark, make_document_rows(texts)), policy)
        .orderBy("doc_id")
        .collect()
    )
    expected = ["[ILLNESS] needs [REMOVED]", "[REMOVED] for [ILLNESS]", texts[2]]
    assert [row.sanitised_text for row in actual] == expected


def test_excludes_non_revealing_texts_and_terms_from_shuffle_joins(spark, monkeypatch):
    join_inputs, original_lookup = [], skew.lookup

    def record_join_inputs(left_df, right_df, *args):
        join_inputs.extend([left_df, right_df])
        return original_lookup(left_df, right_df, *args)

    for module in (skew, personal_data):
        monkeypatch.setattr(module, "lookup", record_join_inputs)
    revealing_texts = ["Zzyzx ann@example.org", "ann@example.org zzyzx"] * 2 + [
        "only ZZYZX"
    ]
    sanitise(
        create_corpus_df(
            spark,
            make_document_rows(
                revealing_texts + [generate_text(n, 50) for n in range(40)]
            ),
        )
    )
    [texts_df] = [
        df for df in join_inputs if "text" in df.columns and "term" not in df.columns
    ]
    [counts_df] = [df for df in join_inputs if "uses" in df.columns]
    assert bag(texts_df.select("text")) == bag(zip(revealing_texts))
    assert bag(counts_df.filter("NOT endswith(form, '*')")) == bag([("zzyzx", 5)])


@pytest.mark.parametrize("slots", [2**20, 8, 1], ids=["roomy", "shared", "full"])
def test_counts_and_edge_case_results_are_independent_of_slot_count(
    spark, monkeypatch, slots
):
    monkeypatch.setattr(skew, "_MATCH_SLOTS", slots, raising=False)
    cases = [
        (1, "Marigold Zzyzx ann@example.org", "mar* [REMOVED] [EMAIL]"),
        (1, "ann@example.org marigold zzyzx", "[EMAIL] mar* [REMOVED]"),
        (1, *["ma mar market " * 200] * 2),
        *[(None, "zzyzx", "[REMOVED]")] * 2,
        *[(None, None, ""), (2, "", ""), (3, "ma", "ma")] * 2,
    ]
    documents = create_corpus_df(
        spark, [(doc_id, text, "web") for doc_id, text, _ in cases]
    )
    policy = RedactionPolicy(max_disclosure=0.8)
    assert sorted(find_revealing_terms(documents, policy).collect()) == [
        ("marigold", 1, "mar*"),
        ("zzyzx", pytest.approx(1 - math.log(2 / 4) / math.log(4 / 614)), "[REMOVED]"),
    ]
    actual = sanitise(documents, policy).select("doc_id", "sanitised_text")
    assert bag(actual) == bag((doc_id, sanitised) for doc_id, _, sanitised in cases)


def test_preserves_edge_case_rows_and_handles_pathological_regex_inputs(spark):
    many_emails = " ".join(f"u{n}@example.org" for n in range(5_000))
    pathological_text = "a" * 200_000 + "@b " + "1." * 100_000 + " x@y" + ".z" * 100_000
    actual = sanitise(
        create_corpus_df(
            spark, EDGE_CASE_ROWS + make_document_rows([many_emails, pathological_text])
        )
    ).collect()
    span_counts = {row.doc_id: len(row.spans) for row in actual}
    assert (span_counts[0], span_counts[1]) == (5_000, 25_001)
    unchanged_rows = [row for row in actual if row.doc_id not in (0, 1)]
    assert bag(unchanged_rows) == bag(
        (doc_id, [], text or "") for doc_id, text, _ in EDGE_CASE_ROWS
    )
