"""Tests for near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from table_publish.llm import near_duplicates
from table_publish.llm.components import connected_components
from table_publish.llm.near_duplicates import (
    LshConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_words,
    make_document_rows,
    generate_text,
    make_shingles,
)
from tests.support import bag, create_df


def reference_component_ids(num_nodes: int, edges: list[tuple]) -> list[int]:
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            for node in (merged := components[src] | components[dst]):
                components[node] = merged
    return [min(component) for component in components]


def duplicates_by_brute_force(
    texts: list[str | None], config: LshConfig
) -> list[tuple]:
    shingle_sets = [make_shingles(text, config.shingle_words) for text in texts]
    threshold_percent = round(100 * config.threshold)
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    component_ids = reference_component_ids(len(texts), edges)
    return [
        (n, len(shingle_sets[n]), component_id, n == component_id)
        for n, component_id in enumerate(component_ids)
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(400, n) for n in range(350, 450)]
        + [(460, 460)]
    )
    edges += [(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(220)]
    labels = dict(
        connected_components(create_df(spark, edges, "a long, b long")).collect()
    )
    expected = reference_component_ids(900, edges)
    assert labels.keys() == {node for edge in edges for node in edge}
    assert all(expected[node] == expected[label] for node, label in labels.items())
    assert len(set(labels.values())) == len({expected[node] for node in labels})


@pytest.mark.parametrize(
    "banding",
    [LshConfig(), LshConfig(0.85, 3, part_shingles=600)],
    ids=["whole", "parts"],
)
def test_near_threshold_clusters_and_transitive_chains_match_brute_force(
    spark, banding
):
    texts = [
        replace_words(generate_text(cluster, 150), n % 6, n)
        for cluster in range(3)
        for n in range(40 * cluster + 5)
    ]
    words = generate_text(7, 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [None, "", " ", "A b", "a\tB", "É", "é", "a b a b a b", "b a b a b a b"]
    random.Random(2).shuffle(texts)
    actual = group_near_duplicates(
        create_corpus_df(spark, make_document_rows(texts)), banding
    )
    assert bag(actual) == bag(duplicates_by_brute_force(texts, banding))


def test_similarity_threshold_is_inclusive(spark):
    sizes = [
        (pair_id, size) for pair_id in range(60) for size in (102, 87 - pair_id % 2)
    ]
    texts = [
        " ".join(f"w{pair_id}x{n}" for n in range(size)) for pair_id, size in sizes
    ]
    actual = group_near_duplicates(
        create_corpus_df(spark, make_document_rows(texts)), LshConfig(0.85, 3)
    )
    assert sorted(row.doc_id for row in actual.filter("NOT kept").collect()) == list(
        range(1, 120, 4)
    )


def test_splits_large_groups_and_shuffles_each_text_about_once(spark, monkeypatch):
    original_links = near_duplicates._links
    tile_sizes = []

    def record_tile_sizes(members, tile, banding):
        tile_sizes.extend(size for _, size in members.groupBy(tile).count().collect())
        return original_links(members, tile, banding)

    monkeypatch.setattr(near_duplicates, "_links", record_tile_sizes)
    duplicate_texts = [generate_text(1, 200)] * 1_000 + [
        replace_words(generate_text(2, 200), 1, n) for n in range(1_000)
    ]
    templated_texts = [
        f"{generate_text(3, 150)} {replace_words(generate_text(4, 30), 30, n)}"
        for n in range(1_000)
    ]
    documents = create_corpus_df(
        spark, make_document_rows(duplicate_texts + templated_texts)
    )
    retained_rows = (
        group_near_duplicates(documents, LshConfig(part_shingles=15_000))
        .filter("kept")
        .collect()
    )
    assert sorted(row.doc_id for row in retained_rows) == [
        0,
        1_000,
        *range(2_000, 3_000),
    ]
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 3_000


def test_deduplicates_identical_rows_and_prefers_non_null_ids(spark):
    documents = create_corpus_df(
        spark, [*EDGE_CASE_ROWS, (77, EDGE_CASE_ROWS[6][1], "a")]
    )
    expected = {*EDGE_CASE_ROWS, (77, EDGE_CASE_ROWS[6][1], "a")} - {EDGE_CASE_ROWS[6]}
    assert bag(drop_near_duplicates(documents)) == bag(expected)


def test_half_band_count_is_derived_from_threshold():
    assert (LshConfig(0.85).halves, LshConfig(0.8).halves, LshConfig(1).halves) == (
        20,
        28,
        2,
    )
