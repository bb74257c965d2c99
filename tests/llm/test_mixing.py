"""Tests for source mixing against a reference that iteratively redistributes excess allocation."""

from __future__ import annotations

import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from table_publish.llm.mixing import (
    mix_sources,
    named_weights,
    plan_mix,
    round_robin_weights,
)
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, split_words
from tests.support import bag

WEIGHTS = round_robin_weights([1, 2, 3])


def skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "a", "B", "é", "\U0001f600", None], [40, 9, 9, 3, 1, 5], k=900
    )
    return [
        (n, "word " * rng.randrange(80), source) for n, source in enumerate(sources)
    ]


def reference_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([1, 2, 3]))
    )
    capped_targets: dict = {}
    while True:
        uncapped_weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }
        scale = (sizes.total() - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped_weights
            if scale * uncapped_weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped_targets | {
                name: scale * weight for name, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


@pytest.mark.parametrize(
    "rows", [skewed_rows(), skewed_rows() + EDGE_CASE_ROWS], ids=["skewed", "odd"]
)
def test_source_totals_are_within_half_a_document_of_target(spark, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    plan = plan_mix(create_corpus_df(spark, rows), WEIGHTS).collect()
    assert bag(row[:3] for row in plan) == bag(
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    )
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row[3:5] == (sizes[source], pytest.approx(target)) for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copy_counts = {row.copies for row in source_rows if row.size}
        assert max(copy_counts) <= min(3, min(copy_counts) + 1)

    assert bag(plan_mix(create_corpus_df(spark, rows[::-1], 7), WEIGHTS)) == bag(plan)
    mixed_df = mix_sources(create_corpus_df(spark, rows), WEIGHTS).select(
        "doc_id", "source"
    )
    assert bag(mixed_df) == bag(row[:2] for row in plan for _ in range(row.copies))


def test_inclusion_odds_are_proportional_to_preference(spark):
    documents = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'one', 'one two') AS text", "'a' AS source"
    )
    plan = plan_mix(
        documents, WEIGHTS, total_share=1.4, preference=lambda size: size**2
    )
    probabilities = dict(plan.groupBy("size").agg(F.avg("copies") - 1).collect())
    odds = {size: p / (1 - p) for size, p in probabilities.items()}
    assert odds[2] / odds[1] == pytest.approx(4, rel=0.1)


def test_sources_without_weight_or_words_are_not_sampled(spark):
    rows = [(1, "a b", None), (2, "c d", "unnamed"), (3, None, "empty")]
    plan = plan_mix(create_corpus_df(spark, rows), named_weights({None: 1, "empty": 5}))
    assert bag(plan.select("doc_id", "target", "taken")) == bag(
        [(1, 4, 4), (2, 0, 0), (3, 0, 0)]
    )
