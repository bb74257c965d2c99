"""Vectorized lookup of 64-bit hashes in a static key set."""

from __future__ import annotations

from functools import cached_property

import numpy as np


class HashIndex:
    """Distinct hashes in ascending order, indexed by a directory of their leading bits."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._bits = len(keys).bit_length() + 2

    def __len__(self) -> int:
        return len(self.keys)

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching `hashes` and their corresponding indices in `keys`."""
        key_idx = self._directory.take(self._slots(hashes))
        query_idx = np.flatnonzero(key_idx < len(self))
        key_idx = key_idx[query_idx].astype(np.int64)
        hits = [(query_idx[:0], key_idx[:0])]
        while len(query_idx):
            candidates = self.keys[key_idx]
            queries = hashes[query_idx]
            matched = np.flatnonzero(candidates == queries)
            hits.append((query_idx[matched], key_idx[matched]))
            pending = np.flatnonzero((candidates < queries) & (key_idx + 1 < len(self)))
            query_idx = query_idx[pending]
            key_idx = key_idx[pending] + 1
        query_indices, key_indices = zip(*hits)
        return np.concatenate(query_indices), np.concatenate(key_indices)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's index in `keys`, or -1 if it is not found."""
        result = np.full(len(hashes), -1, np.int32)
        query_indices, key_indices = self.matches(hashes)
        result[query_indices] = key_indices
        return result

    @cached_property
    def _directory(self) -> np.ndarray:
        """Map each slot to the index of its first key. An empty slot points past the last key."""
        directory = np.full(2**self._bits, len(self), np.int32)
        np.minimum.at(
            directory, self._slots(self.keys), np.arange(len(self), dtype=np.int32)
        )
        return directory

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self._bits)).view(np.int64)
