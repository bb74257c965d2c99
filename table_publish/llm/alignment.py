"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from table_publish.llm.words import segment_ids

# Score for a matching word, and penalties for a substitution and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, 1, 1

_CELLS_PER_ROW = 2**16


class Slices(NamedTuple):
    """Slices of a flat array: sequence `i` is `values[starts[i] : starts[i] + sizes[i]]`."""

    values: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def padded(self, indices: np.ndarray, pad_value: int) -> np.ndarray:
        """Return the selected sequences as a padded matrix, one per column."""
        offsets = np.arange(self.sizes[indices].max())[:, None]
        values = self.values.take(self.starts[indices] + offsets, mode="clip")
        return np.where(offsets < self.sizes[indices], values, pad_value)


def local_alignment_scores(items: Slices, passages: Slices) -> np.ndarray:
    """Score the best local alignment of each item with its passage. All values must be >= -1."""
    scores = np.zeros(len(items.starts), np.int32)
    size_class = np.frexp(items.sizes)[1] * 64 + np.frexp(passages.sizes)[1]
    passage_keys = passages.starts * (len(passages.values) + 1) + passages.sizes
    order = np.argsort(passage_keys, kind="stable")
    for bucket in (
        order[size_class[order] == value] for value in np.unique(size_class)
    ):
        batch_size = max(_CELLS_PER_ROW // max(passages.sizes[bucket].max(), 1), 1)
        for batch in np.split(bucket, range(batch_size, len(bucket), batch_size)):
            _, first_idx, group_ids = np.unique(
                passage_keys[batch], return_index=True, return_inverse=True
            )
            unique_passages = passages.padded(batch[first_idx], -3)
            scores[batch] = _compute_max_scores(
                items.padded(batch, -2), unique_passages, group_ids
            )
    return scores


def _compute_max_scores(
    items: np.ndarray, passages: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Fill the score matrices one item word at a time, keeping only the current row.

    `group_ids` maps each item to its column in `passages`. Items in a group share one matrix,
    computed for the group's first item, until their words diverge.
    """
    row = np.zeros((len(passages) + 1, passages.shape[1]), np.int32)
    max_scores = row[0].copy()
    gap_penalties = GAP * np.arange(len(passages), dtype=np.int32)[:, None]
    first_idx = np.unique(group_ids, return_index=True)[1]
    for words in items:
        if (words != words[first_idx][group_ids]).any():
            _, first_idx, new_group_ids = np.unique(
                (group_ids << 32) + words, return_index=True, return_inverse=True
            )
            row, max_scores, passages = (
                array.take(group_ids[first_idx], -1)
                for array in (row, max_scores, passages)
            )
            group_ids = new_group_ids
        diagonal = (
            row[:-1]
            + (passages == words[first_idx]) * np.int32(MATCH + MISMATCH)
            - MISMATCH
        )
        cell_scores = np.maximum(np.maximum(diagonal, row[1:] - GAP), 0)
        # With a linear gap penalty, skipping passage words is a running maximum along the row.
        row[1:] = np.maximum.accumulate(cell_scores + gap_penalties) - gap_penalties
        np.maximum(max_scores, row.max(axis=0), out=max_scores)
    return max_scores[group_ids]


def score_upper_bounds(in_passage: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return an upper bound on each item's score, given which of its words occur in its passage.

    The bound is the maximum subarray score when all those words match. Items must be non-empty.
    """
    word_scores = np.where(in_passage, MATCH, -min(MISMATCH, GAP))
    # Shift each item below all earlier prefix sums, so one running minimum works for all items.
    prefix_sums = np.cumsum(word_scores) - segment_ids(bounds) * (
        MATCH * len(word_scores)
    )
    return np.maximum.reduceat(
        prefix_sums - np.minimum.accumulate(prefix_sums - word_scores), bounds[:-1]
    )
