"""Deduplicate passages across a corpus with sharded Aho-Corasick automata.

A single automaton over all repeated passages would not fit on one machine, and scanning every
document in every shard would take quadratic time. Passages and documents are co-partitioned instead:

1. A window's anchor is its minimizer (lowest-hashing n-gram), so equal windows have equal anchors.
   Consecutive windows sharing an anchor form a stretch. Anchors are counted over the whole corpus.
2. Every document is split into stretches. Those with a repeated anchor are routed to that anchor's
   shard; the rest cannot contain a match and are skipped.
3. Each shard verifies its candidate passages by exact comparison, compiles them into an automaton,
   and scans its stretches with it. Every occurrence of a passage after the first is removed.
4. Hot anchors are salted across several shards to limit skew. The windows those shards retain are
   repartitioned by window hash, and step 3 runs again.

Exact duplicate texts skip these steps, since all their windows already occur in the first copy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_publish.llm.documents import iter_chunks, iter_chunks_by_key, text_or_empty
from table_publish.llm.words import (
    Words,
    to_binary_array,
    to_list_array,
    counts_to_bounds,
    ngram_hashes,
    segment_ids,
    concat_ranges,
    reduce_segments,
    run_bounds,
    mix64,
    merge_spans,
)
from table_publish.operators.skew import lookup
from table_publish.storage import checkpoint

Batches = Iterable[pa.RecordBatch]

_ALL_WORDS = 2**31 - 1
_DOCUMENT_KEYS = ["position", "variant"]
_ANCHORS_SCHEMA = "position long, variant int, anchor long"

# A span with text is a stretch still to be checked. Null text marks a span for removal.
_SPANS_SCHEMA = "shard long, is_part boolean, position long, variant int, start int, end int, text binary"
_REPORT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: int, end: int>>, kept_text binary"
)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    anchor_words: int = 7,
    shard_stretches: int = 1000,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, the `removed` word spans and `kept_text` per row.

    A word is removed if it is in a sequence of `window` words that also starts earlier, either in a
    document with a smaller id or in the same document. Matching runs on the original input and
    compares words exactly, ignoring whitespace differences. Words are removed together with their
    trailing whitespace; all other text is unchanged.

    Texts shorter than `window` words are left intact. Null ids sort last. Rows that share an id are
    ordered by a hash of their text, and duplicate rows all get the same result.
    `anchor_words` and `shard_stretches` affect only partitioning, not the output.
    """
    if min(window, anchor_words, shard_stretches) < 1:
        raise ValueError("window, anchor_words and shard_stretches must be at least 1")
    stages = _PassageDedupStages(window, min(anchor_words, window))
    doc_id = F.col("doc_id").cast("long")
    texts = documents.select(
        doc_id,
        F.coalesce(doc_id, F.lit(2**63 - 1)).alias("position"),
        F.hash(text_or_empty()).alias("variant"),
        text_or_empty().alias("text"),
    )

    digests = texts.select(
        *_DOCUMENT_KEYS, F.unhex(F.sha2("text", 256)).alias("digest")
    )
    first_seen = digests.groupBy("digest").agg(F.min("position").alias("first"))
    duplicates = (
        lookup(digests, first_seen, ["digest"])
        .filter("position > first")
        .select(*_DOCUMENT_KEYS)
    )
    duplicates = checkpoint(
        duplicates.withColumns({"start": F.lit(0), "end": F.lit(_ALL_WORDS)})
    )

    # All joins with `texts` reuse the same shuffle exchange.
    anchors = texts.join(duplicates, _DOCUMENT_KEYS, "anti").mapInArrow(
        stages.list_anchors, _ANCHORS_SCHEMA
    )

    # Cap the salt count at the square root of the anchor's count to keep shards small in both passes.
    num_salts = F.ceil(
        F.least(F.col("count") / shard_stretches, F.sqrt("count"))
    ).alias("parts")
    repeated_anchors = (
        anchors.groupBy("anchor")
        .count()
        .filter("count > 1")
        .select("anchor", num_salts)
    )
    routes = lookup(anchors, repeated_anchors, ["anchor"]).groupBy(*_DOCUMENT_KEYS)
    routes = routes.agg(F.collect_set(F.struct("anchor", "parts")).alias("routes"))

    spans = texts.join(routes, _DOCUMENT_KEYS).mapInArrow(
        stages.cut_stretches, _SPANS_SCHEMA
    )
    for _ in range(2):
        sharded = spans.repartition("shard").sortWithinPartitions("shard")
        spans = sharded.mapInArrow(stages.judge_shards, _SPANS_SCHEMA)
    spans = spans.select(duplicates.columns).union(duplicates)
    removals = spans.groupBy(*_DOCUMENT_KEYS).agg(
        F.collect_set(F.struct("start", "end")).alias("cuts")
    )
    with_removals = texts.join(removals, _DOCUMENT_KEYS, "left")
    report = with_removals.mapInArrow(
        partial(_remove_spans, window=window), _REPORT_SCHEMA
    )
    return report.withColumn("kept_text", F.col("kept_text").cast("string"))


@dataclass(frozen=True)
class _PassageDedupStages:
    window: int
    anchor_words: int

    def list_anchors(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            row, anchors, _, _ = self._stretches(Words.of(chunk["text"]))
            yield chunk.select(_DOCUMENT_KEYS).take(row).append_column(
                "anchor", anchors.view(np.int64)
            )

    def cut_stretches(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.of(chunk["text"])
            row, anchors, starts, ends = self._stretches(words)
            routes = chunk["routes"].flatten().sort(by="anchor")
            repeated_anchors, num_salts = (
                routes.field(name).to_numpy() for name in ("anchor", "parts")
            )
            route_idx = np.searchsorted(repeated_anchors[:-1], anchors.view(np.int64))
            matched = np.flatnonzero(
                repeated_anchors[route_idx] == anchors.view(np.int64)
            )
            row = row[matched]
            starts = starts[matched]
            ends = ends[matched]
            num_salts = num_salts[route_idx[matched]]

            first_word = words.bounds[row]
            doc_hash = mix64(chunk["position"].to_numpy()[row].view(np.uint64))
            location_hash = mix64(doc_hash + (starts - first_word).view(np.uint64))
            salt = location_hash % num_salts.view(np.uint64)
            doc_spans = (
                chunk.select(_DOCUMENT_KEYS).take(row),
                starts - first_word,
                ends - first_word,
            )
            yield _build_spans_batch(
                anchors[matched] + salt,
                num_salts > 1,
                *doc_spans,
                words.passages(starts, ends),
            )

    def judge_shards(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Find duplicates in stretches sorted by shard, a few complete shards at a time."""
        for spans in iter_chunks_by_key(batches, "shard"):
            yield spans.filter(spans["text"].is_null())
            yield from self._judge(spans.filter(spans["text"].is_valid()))

    def _stretches(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return each stretch's row index, anchor, and start and end word offsets."""
        ngrams = ngram_hashes(words.hashes(), self.anchor_words)
        rolling_min = (ngrams >> 32 << 32) | np.arange(len(ngrams), dtype=np.uint64)
        covered = 1
        ngrams_per_window = self.window - self.anchor_words + 1
        while step := min(covered, ngrams_per_window - covered):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered = covered + step
        windows = self._windows(words)
        anchor_idx = rolling_min[windows].astype(np.uint32)
        runs = run_bounds(anchor_idx)
        starts = windows[runs[:-1]]
        ends = windows[runs[1:] - 1] + self.window
        row = np.searchsorted(words.bounds, starts, "right") - 1
        return row, ngrams[anchor_idx[runs[:-1]]], starts, ends

    def _judge(self, stretches: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the spans to remove, then the windows of salted shards that need a second pass."""
        sort_keys = [*_DOCUMENT_KEYS, "start"]
        stretches = stretches.sort_by([(name, "ascending") for name in sort_keys])
        stretches = stretches.take(
            run_bounds(*(stretches[name].to_numpy() for name in sort_keys))[:-1]
        )
        words = Words.of(stretches["text"])
        windows = self._windows(words)
        hashes = ngram_hashes(words.hashes(), self.window)[windows]
        starts, ends = _find_duplicate_occurrences(
            words, *self._recurring(windows, hashes)
        )

        def to_doc_spans(starts: np.ndarray, ends: np.ndarray) -> tuple:
            row = np.searchsorted(words.bounds, starts, "right") - 1
            offset = stretches["start"].to_numpy()[row] - words.bounds[row]
            return (
                stretches.select(_DOCUMENT_KEYS).take(row),
                starts + offset,
                ends + offset,
            )

        documents, *span = to_doc_spans(starts, ends)
        yield _build_spans_batch(
            documents["position"].to_numpy(), False, documents, *span, None
        )

        is_pending = np.repeat(stretches["is_part"].to_numpy(False), words.counts)
        is_pending[concat_ranges(starts, ends - starts - self.window + 1)] = False
        shards, starts = hashes[is_pending[windows]], windows[is_pending[windows]]
        ends = starts + self.window
        yield _build_spans_batch(
            shards, False, *to_doc_spans(starts, ends), words.passages(starts, ends)
        )

    def _recurring(
        self, windows: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find candidate duplicates by hash. Return their starts, first occurrences and lengths."""
        _, first_idx, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        sources = windows[first_idx[inverse]]
        starts = windows[sources < windows]
        sources = sources[sources < windows]
        runs = run_bounds(starts - np.arange(len(starts)), starts - sources)
        return starts[runs[:-1]], sources[runs[:-1]], np.diff(runs) + self.window - 1

    def _windows(self, words: Words) -> np.ndarray:
        return concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - self.window + 1, 0)
        )


def _find_duplicate_occurrences(
    words: Words, starts: np.ndarray, sources: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Verify the candidate passages and return every occurrence of each except the first."""
    # Encode each word as two characters from disjoint alphabets to keep the trie shallow and narrow.
    high, low = np.divmod(words.strings().dictionary_encode().indices.to_numpy(), 64)
    code_points = np.column_stack([low + 0x20, high + 0x10000]).astype("<u4")
    encoded = code_points.tobytes().decode("utf-32-le")

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    candidates = (2 * np.column_stack([starts, sources, sizes])).tolist()
    for pattern_id, (start, source, size) in enumerate(candidates):
        if encoded.startswith(passage := encoded[start : start + size], source):
            automaton.add_word(passage, pattern_id)
    automaton.make_automaton()
    matches = chain.from_iterable(automaton.iter(encoded) if len(automaton) else ())
    last_char_idx, pattern_id = np.fromiter(matches, np.int64).reshape(-1, 2).T

    ends = last_char_idx // 2 + 1
    in_one_stretch = (
        ends - sizes[pattern_id]
        >= words.bounds[np.searchsorted(words.bounds, ends) - 1]
    )
    ends = ends[in_one_stretch]
    pattern_id = pattern_id[in_one_stretch]
    duplicate_idx = np.delete(
        np.arange(len(ends)), np.unique(pattern_id, return_index=True)[1]
    )
    return ends[duplicate_idx] - sizes[pattern_id[duplicate_idx]], ends[duplicate_idx]


def _build_spans_batch(
    shards: np.ndarray,
    is_salted: np.ndarray | bool,
    documents: pa.RecordBatch,
    starts: np.ndarray,
    ends: np.ndarray,
    texts: pa.Array | None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": shards.view(np.int64),
            "is_part": np.full(len(shards), is_salted),
            **{name: documents[name] for name in _DOCUMENT_KEYS},
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
            "text": pa.nulls(len(shards), pa.binary()) if texts is None else texts,
        }
    )


def _remove_spans(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words, spans = Words.of(chunk["text"]), chunk["cuts"].flatten()
        row = segment_ids(
            counts_to_bounds(chunk["cuts"].value_lengths().fill_null(0).to_numpy())
        )
        starts, ends = (spans.field(name).to_numpy() for name in ("start", "end"))
        ends = np.minimum(ends, words.counts[row], dtype=np.int32)
        row, starts, ends = merge_spans(
            *(array[ends >= window] for array in (row, starts, ends))
        )
        bounds = np.searchsorted(row, np.arange(len(chunk) + 1))

        word_starts = np.append(words.starts, len(words.data))
        start_byte = word_starts[words.bounds[row] + starts]
        end_byte = np.minimum(
            word_starts[words.bounds[row] + ends], words.text_bounds[row + 1] - 1
        )
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[concat_ranges(start_byte, end_byte - start_byte)] = keep_mask[
            words.text_bounds - 1
        ] = False
        removed_bytes = reduce_segments(np.add, end_byte - start_byte, bounds)
        output_bounds = counts_to_bounds(np.diff(words.text_bounds) - 1 - removed_bytes)

        removed = pa.record_batch({"start": starts, "end": ends}).to_struct_array()
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": reduce_segments(
                    np.add, (ends - starts).astype(np.int64), bounds
                ),
                "removed": to_list_array(removed, bounds),
                "kept_text": to_binary_array(words.data[keep_mask], output_bounds),
            }
        )
