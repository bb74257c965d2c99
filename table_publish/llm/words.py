"""Vectorised word tokenisation and n-gram hashing for batches of texts, using flat numpy arrays.

A `bounds` array holds the offsets that split a flat array into one segment per text: text `i`
covers the half-open range from `bounds[i]` to `bounds[i + 1]`.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_PREFIX_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """The words in an array of texts, as byte ranges delimited by ASCII whitespace.

    `data` holds each text's bytes plus a trailing space, at the offsets in `text_bounds`.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = b"") -> Words:
        """Split texts on whitespace and any additional `separators`. Texts must not be null."""
        terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        text_bounds = counts_to_bounds(pc.binary_length(terminated).to_numpy())
        content = memoryview(terminated.buffers()[2])[: text_bounds[-1]]
        padded = b"".join([b" ", content, b" " * 8])
        if separators:
            padded = padded.translate(
                bytes.maketrans(separators, b" " * len(separators))
            )
        data = np.frombuffer(padded, np.uint8)
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = edges[0::2] + 1, edges[1::2] + 1
        return cls(
            data,
            text_bounds + 1,
            starts,
            ends,
            np.searchsorted(starts, text_bounds + 1),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self) -> pa.BinaryArray:
        """Return the words of all texts, in order."""
        edges = np.zeros(2 * len(self.starts) + 1, np.int32)
        edges[1::2], edges[2::2] = self.starts, self.ends
        return to_binary_array(self.data, edges).take(np.arange(1, len(edges) - 1, 2))

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return the bytes spanned by each range of word indices `[start, end)`."""
        lengths = self.ends[ends - 1] - self.starts[starts]
        return to_binary_array(
            self.data[concat_ranges(self.starts[starts], lengths)],
            counts_to_bounds(lengths),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, eight bytes at a time."""
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        prefixes = uint64_windows[self.starts] & _PREFIX_BYTE_MASKS.take(
            lengths, mode="clip"
        )
        hashes = mix64(prefixes + lengths.view(np.uint64) * _GOLDEN_GAMMA)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = uint64_windows[
                self.starts[pending] + offset
            ] & _PREFIX_BYTE_MASKS.take(remaining, mode="clip")
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each n-gram, ignoring the boundaries between texts."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, n):
        ngrams *= _GOLDEN_GAMMA
        ngrams += hashes[offset : offset + count]
    return ngrams


def shingle_hashes(
    hashes: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's `n`-word shingles. A shorter text yields one, or none if it has no words."""
    word_counts = np.diff(bounds)
    starts = bounds[:-1] + np.arange(len(word_counts)) * (n - 1)
    padded = np.zeros(len(hashes) + len(word_counts) * (n - 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = hashes
    shingle_counts = np.maximum(word_counts - n + 1, np.minimum(word_counts, 1))
    return mix64(
        ngram_hashes(padded, n)[concat_ranges(starts, shingle_counts)]
    ), counts_to_bounds(shingle_counts)


def distinct(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's distinct values in ascending order, their counts and new bounds."""
    values = values.copy()
    for start, stop in pairwise(bounds.tolist()):
        values[start:stop].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[bounds] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, bounds),
    )


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each segment with `ufunc`. Empty segments yield 0."""
    is_nonempty = np.diff(bounds) > 0
    reduced = ufunc.reduceat(values, bounds[:-1][is_nonempty])
    result = np.zeros(len(is_nonempty), reduced.dtype)
    result[is_nonempty] = reduced
    return result


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to segment bounds."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)` into one array."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs over which all columns are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping spans within each group, and sort them by group and start."""
    order = np.lexsort([starts, groups])
    groups = groups[order]
    starts = starts[order]
    ends = ends[order]
    group_offsets = segment_ids(run_bounds(groups)) * (int(ends.max(initial=0)) + 1)
    running_max_end = np.maximum.accumulate(
        np.concatenate([[-1], group_offsets + ends])
    )
    first_indices = np.flatnonzero(group_offsets + starts > running_max_end[:-1])
    return (
        groups[first_indices],
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array with one value per segment of bytes."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per matrix row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
