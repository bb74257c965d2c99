"""Test vectorized word and shingle operations against pure Python reference implementations."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from table_publish.llm.documents import get_chunk_slices
from table_publish.llm.hash_index import HashIndex
from table_publish.llm.words import Words, distinct, shingle_hashes, merge_spans
from tests.llm.corpora import make_shingles, split_words

PIECES = st.sampled_from(
    ["a", "b", "é", "\0", "\xa0", " ", "\n", "\x0b", "abcdefgh", "x" * 31]
)
TEXTS = st.lists(st.lists(PIECES, max_size=30).map("".join), max_size=6)
HASHES = st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1))

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(TEXTS)
def test_splits_and_hashes_whole_words(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@deterministic_settings
@given(TEXTS, st.integers(1, 4))
def test_deduplicates_shingles_per_text(texts, shingle_size):
    words = Words.of(pa.array(texts, pa.string()))
    hashes, _, bounds = distinct(
        *shingle_hashes(words.hashes(), words.bounds, shingle_size)
    )
    expected_shingles = [make_shingles(text, shingle_size) for text in texts]
    assert np.diff(bounds).tolist() == list(map(len, expected_shingles))
    assert len(set(hashes.tolist())) == len(set().union(*expected_shingles))


@deterministic_settings
@given(HASHES, HASHES)
def test_hash_index_finds_only_indexed_keys(keys, probes):
    keys = sorted(set(keys))
    positions = HashIndex(np.array(keys, np.uint64)).find(
        np.array(probes + keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in probes + keys
    ]


def test_merges_overlapping_and_adjacent_spans_per_group():
    spans = np.array([(2, 0, 1), (1, 5, 6), (1, 0, 3), (1, 1, 2), (1, 3, 4)])
    assert np.column_stack(merge_spans(*spans.T)).tolist() == [
        [1, 0, 4],
        [1, 5, 6],
        [2, 0, 1],
    ]


def test_chunks_cover_each_text_exactly_once():
    chunks = get_chunk_slices(
        pa.array(["x" * size for size in (0, 900, 10, 5_000, 1)]), 1_000
    )
    assert len(chunks) == 3 and (chunks[0].start, chunks[-1].stop) == (0, 5)
    assert all(first.stop == second.start for first, second in pairwise(chunks))
