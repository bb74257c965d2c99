"""Fingerprint documents with one-permutation MinHash.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash. An empty
bin copies the first non-empty bin in its own random probe sequence (optimal densification:
Shrivastava, 2017). Only the lowest bits of each bin are stored (Li and König, 2010), so unrelated
bins can collide, which `likeness` corrects for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from table_publish.llm.documents import map_texts, text_or_empty
from table_publish.llm.words import Words, segment_ids, mix64, shingle_hashes

_EMPTY_BIN = np.iinfo(np.uint64).max

# Fingerprints are compared 32 bits, or 8 hexadecimal digits, at a time.
_PART_BITS, _PART_DIGITS = 32, 8


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of `bins` times `bits` bits over shingles of `shingle_words` words.

    ASCII case and whitespace differences are ignored. A text shorter than `shingle_words` forms a
    single shingle. Texts without words share one fingerprint, which is dissimilar to all others.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or self.bins < 1
            or self.bins * self.bits % _PART_BITS
        ):
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and bins times bits a multiple of 32"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute a text's fingerprint as a hex string. Null is treated as an empty string."""
        return F.lower(
            F.hex(map_texts(self._packed, "binary", F.coalesce(text, F.lit(""))))
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        lsb_mask = sum(1 << shift for shift in range(0, _PART_BITS, self.bits))

        def add_mismatches(acc: Column, part_idx: Column) -> Column:
            left_part, right_part = (
                F.conv(
                    F.substring(side, part_idx * _PART_DIGITS + 1, _PART_DIGITS), 16, 10
                )
                for side in (left, right)
            )
            diff = left_part.cast("long").bitwiseXOR(right_part.cast("long"))
            # Adding ones to a bin's lower bits carries into its top bit if any of them is set.
            msb_mask = lsb_mask << (self.bits - 1)
            lower_mask = msb_mask - lsb_mask
            mismatches = (diff.bitwiseAND(lower_mask) + lower_mask).bitwiseOR(diff)
            return acc + F.bit_count(mismatches.bitwiseAND(msb_mask))

        part_indices = F.sequence(
            F.lit(0), F.lit(self.bins * self.bits // _PART_BITS - 1)
        )
        match_rate = 1 - F.aggregate(part_indices, F.lit(0), add_mismatches) / self.bins
        collision_prob = 2.0**-self.bits
        estimate = (match_rate - collision_prob) / (1 - collision_prob)
        return F.when(
            left.isNotNull() & right.isNotNull(), F.greatest(estimate, F.lit(0.0))
        )

    def _packed(self, texts: pa.Array) -> pa.Array:
        words = Words.of(pc.ascii_lower(texts))
        hashes, bounds = shingle_hashes(
            words.hashes(), words.bounds, self.shingle_words
        )
        bin_ids = (((hashes >> 32) * np.uint64(self.bins)) >> 32).view(np.int64)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN)
        np.minimum.at(min_hashes, segment_ids(bounds) * self.bins + bin_ids, hashes)

        low_bits = _densify(min_hashes.reshape(-1, self.bins)).astype(np.uint8) & (
            2**self.bits - 1
        )
        shifts = np.arange(0, 8, self.bits, dtype=np.uint8)
        by_byte = (
            low_bits.reshape(len(texts), self.bins // len(shifts), len(shifts))
            << shifts
        )
        return pa.array(map(bytes, np.bitwise_or.reduce(by_byte, axis=2)), pa.binary())


def fingerprint_documents(
    documents: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Return `doc_id` and `fingerprint` for each document, without a shuffle."""
    return documents.select(
        "doc_id", fingerprinter.fingerprint(text_or_empty()).alias("fingerprint")
    )


def _densify(min_hashes: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin it probes. All rows use the same probes."""
    num_bins = min_hashes.shape[1]
    is_filled = min_hashes != _EMPTY_BIN
    rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    dense = min_hashes.copy()
    probe_seeds = np.arange(num_bins, dtype=np.uint64)
    while len(rows):
        probe_seeds += np.uint64(num_bins)
        candidates = min_hashes[
            rows, (mix64(probe_seeds) % num_bins).view(np.int64)[empty_bins]
        ]
        dense[rows, empty_bins] = candidates
        still_empty = candidates == _EMPTY_BIN
        rows = rows[still_empty]
        empty_bins = empty_bins[still_empty]
    return dense
