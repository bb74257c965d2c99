"""Detect exact and edited copies of benchmark items in training documents.

Each position in an item yields one seed: the shortest rare n-gram starting there, based on word
frequencies across the corpus. Seeds are hash-joined to the n-grams of every document. The passage
around each hit is then aligned with the item using Smith-Waterman.

Rarity is estimated from unigram probabilities, not from the count of the n-gram itself, so an item
that leaked into a third of the corpus keeps its seeds.

Text shared by many items also keeps its seeds. Two lossless optimizations limit the cost: alignment
is skipped when a passage has too few of an item's words to reach the threshold, and items share
the computation for a passage as long as they differ only in words absent from that passage.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from table_publish.llm.alignment import (
    GAP,
    MATCH,
    Slices,
    local_alignment_scores,
    score_upper_bounds,
)
from table_publish.llm.documents import (
    count_tokens,
    iter_chunks,
    pack_keyed_rows,
    map_texts,
    row_key,
    text_or_empty,
)
from table_publish.llm.hash_index import HashIndex
from table_publish.llm.words import (
    Words,
    to_list_array,
    counts_to_bounds,
    ngram_hashes,
    concat_ranges,
    run_bounds,
    merge_spans,
)
from table_publish.operators.skew import lookup, with_preceding
from table_publish.storage import checkpoint

_MATCHES_SCHEMA = (
    "array<struct<item_id: bigint, alignment_score: int, similarity: double>>"
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_UNSPACED_LETTER = (
    r"[\p{IsHan}\p{IsHira}\p{IsKana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
)

# Size of the hash filter that avoids counting most non-benchmark words individually.
_WORD_SLOTS = 2**22

# Approximate number of hits, or item words, that a task processes at a time.
_CHUNK_SIZE = 2**19

# Passages are widened to multiples of this many words, so similar-sized items share a passage.
_PASSAGE_STEP = 32


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for leak detection. Matching ignores case and punctuation.

    A seed has 2 to `longest_seed` words, and is rare if its surprisal is at least `seed_bits`.
    Sharing `longest_seed` consecutive words with an item triggers an alignment, regardless of how
    many items contain them.

    Similarity is the alignment score divided by the score of an exact copy. A passage is a leak if
    it reaches `min_similarity` or the score of `sure_words` matching words. A passage scoring less
    than `least_words` matching words is never a leak, unless it matches a shorter item in full.

    Such short items require an exact match and a total surprisal of at least `seed_bits`. Scripts
    without spaces tokenize a whole clause as one word, so `sure_words` letters also qualify there.

    Seeds are selected once for the whole benchmark. Tasks then load it in blocks of at most
    `block_bytes` plus one item. Each block requires one corpus scan, and the block size does not
    affect the results.
    """

    min_similarity: float = 0.5
    sure_words: int = 13
    least_words: int = 5
    seed_bits: float = 26.0
    longest_seed: int = 5
    block_bytes: int = 8 * 2**20

    def required_score(self, item_sizes: np.ndarray) -> np.ndarray:
        required_words = np.clip(
            self.min_similarity * item_sizes, self.least_words, self.sure_words
        )
        return MATCH * np.where(
            item_sizes < self.least_words, item_sizes, required_words
        )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return `doc_id`, `item_id`, `alignment_score` and `similarity` for each document-item match.

    Clean documents produce no rows. `benchmark` has a nullable integer `item_id` and a `text`
    column. Items are deduplicated, and an empty benchmark produces no matches.
    """
    leaks = documents.limit(0).select(
        "doc_id", F.inline(F.array().cast(_MATCHES_SCHEMA))
    )
    for block in _split_into_blocks(
        _build_seeded_items(documents, benchmark, rule), rule.block_bytes
    ):
        index = _SeedIndex.of(block.toArrow(), rule)
        block_leaks = documents.select("doc_id", _valid_text()).mapInArrow(
            index.leaks, leaks.schema
        )
        leaks = leaks.union(checkpoint(block_leaks))
    return leaks


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that `find_leaks` would flag. With a single block, no text is shuffled."""
    blocks = _split_into_blocks(
        _build_seeded_items(documents, benchmark, rule), rule.block_bytes
    )
    if len(blocks) <= 1:
        return (
            documents.filter(~_is_contaminated(blocks[0], rule))
            if blocks
            else documents
        )
    # Checkpoint each block's results so that a task never holds more than one block in memory.
    contaminated_dfs = (
        documents.filter(_is_contaminated(block, rule)) for block in blocks
    )
    keys = reduce(
        DataFrame.union, (checkpoint(df.select(row_key())) for df in contaminated_dfs)
    )
    return lookup(
        pack_keyed_rows(documents), keys.toDF("key").distinct(), ["key"], "anti"
    ).select("row.*")


def _is_contaminated(block: DataFrame, rule: LeakRule) -> Column:
    """Build a predicate that is true for documents matching any item in the block."""
    return map_texts(
        _SeedIndex.of(block.toArrow(), rule).are_leaking, "boolean", _valid_text()
    )


class _Seeds(NamedTuple):
    """Inverted index of same-length seeds: key `i` maps to `places[bounds[i] : bounds[i + 1]]`."""

    length: int
    keys: HashIndex
    bounds: np.ndarray
    places: np.ndarray

    @classmethod
    def at(cls, positions: np.ndarray, ngrams: np.ndarray, length: int) -> _Seeds:
        positions = positions[np.argsort(ngrams[positions])]
        bounds = run_bounds(ngrams[positions])
        return cls(length, HashIndex(ngrams[positions[bounds[:-1]]]), bounds, positions)


@dataclass(frozen=True)
class _SeedIndex:
    """Seed index over a block of items, whose words are encoded as `vocabulary` ids."""

    rule: LeakRule
    item_ids: pa.Array
    vocabulary: HashIndex
    words: np.ndarray
    bounds: np.ndarray
    seeds: list[_Seeds]

    @classmethod
    def of(cls, items: pa.Table, rule: LeakRule) -> _SeedIndex:
        word_lists = items["words"].combine_chunks()
        bounds = counts_to_bounds(word_lists.value_lengths().to_numpy())
        hashes = word_lists.flatten().field("token").to_numpy().view(np.uint64)
        seed_lengths = word_lists.flatten().field("seed_length").to_numpy()
        seeds = [
            _Seeds.at(
                np.flatnonzero(seed_lengths == length),
                ngram_hashes(hashes, length),
                length,
            )
            for length in np.unique(seed_lengths[seed_lengths > 0]).tolist()
        ]
        vocabulary = HashIndex(np.unique(hashes))
        item_ids = items["item_id"].combine_chunks()
        return cls(rule, item_ids, vocabulary, vocabulary.find(hashes), bounds, seeds)

    def leaks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per document-item match, using its best alignment."""
        for chunk in filter(len, iter_chunks(batches)):
            for text_idx, item_idx, scores in self._leaks(
                chunk["text"], np.zeros(len(chunk), bool)
            ):
                columns = {
                    "doc_id": chunk["doc_id"].take(text_idx),
                    "item_id": self.item_ids.take(item_idx),
                    "alignment_score": scores,
                    "similarity": scores / (MATCH * self._sizes(item_idx)),
                }
                yield pa.record_batch(columns)

    def are_leaking(self, texts: pa.Array) -> pa.Array:
        is_contaminated = np.zeros(len(texts), bool)
        for text_idx, _, _ in self._leaks(texts, is_contaminated):
            is_contaminated[text_idx] = True
        return pa.array(is_contaminated)

    def _leaks(
        self, texts: pa.Array, skip_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of text indices, item indices and best scores.

        Skips texts flagged in `skip_mask`, which the caller may update between chunks.
        """
        tokenized = _normalize_words(texts)
        hashes = tokenized.hashes()
        word_ids = self.vocabulary.find(hashes)
        in_vocab_pos = np.flatnonzero(word_ids >= 0)
        occurrences = np.append(
            np.sort(_encode_occurrence_keys(word_ids[in_vocab_pos], in_vocab_pos)),
            np.iinfo(np.int64).max,
        )
        for hit_pos, seed_pos in self._hits(hashes, tokenized.bounds):
            text_idx = np.searchsorted(tokenized.bounds, hit_pos, "right") - 1
            is_pending = ~skip_mask[text_idx]
            text_idx = text_idx[is_pending]
            hit_pos = hit_pos[is_pending]
            seed_pos = seed_pos[is_pending]
            text_idx, item_idx, starts, ends = self._passages(
                text_idx, hit_pos, seed_pos, tokenized.bounds
            )
            sizes = self._sizes(item_idx)
            scores = np.zeros(len(item_idx), np.int32)
            for chunk in _split_offsets(np.cumsum(sizes) - sizes):
                passages = Slices(word_ids, starts[chunk], ends[chunk] - starts[chunk])
                scores[chunk] = self._scores(item_idx[chunk], passages, occurrences)
            leak_idx = np.flatnonzero(scores >= self.rule.required_score(sizes))
            leak_idx = leak_idx[np.argsort(-scores[leak_idx])]
            pair_keys = text_idx[leak_idx] * len(self.item_ids) + item_idx[leak_idx]
            best_idx = leak_idx[np.unique(pair_keys, return_index=True)[1]]
            yield text_idx[best_idx], item_idx[best_idx], scores[best_idx]

    def _scores(
        self, item_idx: np.ndarray, passages: Slices, occurrences: np.ndarray
    ) -> np.ndarray:
        """Return each item's alignment score, or 0 if its upper bound is below the threshold."""
        sizes = self._sizes(item_idx)
        word_ids = self.words[concat_ranges(self.bounds[item_idx], sizes)]
        bounds = counts_to_bounds(sizes)
        search_keys = _encode_occurrence_keys(
            word_ids, np.repeat(passages.starts, sizes)
        )
        in_passage = occurrences[
            np.searchsorted(occurrences, search_keys)
        ] - search_keys < np.repeat(passages.sizes, sizes)
        is_candidate = score_upper_bounds(
            in_passage, bounds
        ) >= self.rule.required_score(sizes)
        # Words absent from the passage all score the same, so one sentinel lets items share work.
        word_ids[~in_passage] = len(self.vocabulary)
        scores = np.zeros(len(item_idx), np.int32)
        scores[is_candidate] = local_alignment_scores(
            Slices(word_ids, bounds[:-1][is_candidate], sizes[is_candidate]),
            Slices(
                passages.values,
                passages.starts[is_candidate],
                passages.sizes[is_candidate],
            ),
        )
        return scores

    def _passages(
        self,
        text_idx: np.ndarray,
        hit_pos: np.ndarray,
        seed_pos: np.ndarray,
        text_bounds: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, item index, start and end of the merged passages around hits."""
        item_idx = np.searchsorted(self.bounds, seed_pos, "right") - 1
        # Gap penalties cannot exceed the match scores, which limits an alignment's span.
        span_factor = 1 + MATCH // GAP
        starts = np.maximum(
            hit_pos - span_factor * (seed_pos - self.bounds[item_idx]),
            text_bounds[text_idx],
        )
        ends = hit_pos + span_factor * (self.bounds[item_idx + 1] - seed_pos)
        starts -= (starts - text_bounds[text_idx]) % _PASSAGE_STEP
        ends = np.minimum(
            ends + (text_bounds[text_idx] - ends) % _PASSAGE_STEP,
            text_bounds[text_idx + 1],
        )
        pair_keys, starts, ends = merge_spans(
            text_idx * len(self.item_ids) + item_idx, starts, ends
        )
        return *np.divmod(pair_keys, len(self.item_ids)), starts, ends

    def _hits(
        self, hashes: np.ndarray, text_bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Join the texts' n-grams to the seeds and yield the start positions on both sides.

        Pairs are yielded in chunks, with all hits for an item in the same chunk.
        """
        matches = [np.zeros((4, 0), np.int64)]
        hit_offset = 0
        for seeds in self.seeds:
            hit_pos, key_idx = seeds.keys.matches(ngram_hashes(hashes, seeds.length))
            within_text = (
                hit_pos + seeds.length
                <= text_bounds[np.searchsorted(text_bounds, hit_pos, "right")]
            )
            key_order = np.flatnonzero(within_text)[np.argsort(key_idx[within_text])]
            key_bounds = run_bounds(key_idx[key_order])
            key_idx = key_idx[key_order[key_bounds[:-1]]]
            seed_counts = seeds.bounds[key_idx + 1] - seeds.bounds[key_idx]
            starts, counts = np.repeat(
                [hit_offset + key_bounds[:-1], np.diff(key_bounds)], seed_counts, axis=1
            )
            seed_pos = seeds.places[concat_ranges(seeds.bounds[key_idx], seed_counts)]
            matches.append((hit_pos[key_order], seed_pos, starts, counts))
            hit_offset += len(key_order)
        all_hit_pos, seed_pos, starts, counts = map(np.concatenate, zip(*matches))
        order = np.argsort(seed_pos)
        seed_pos = seed_pos[order]
        starts = starts[order]
        counts = counts[order]
        item_bounds = run_bounds(np.searchsorted(self.bounds, seed_pos, "right"))
        for chunk in _split_offsets(
            np.repeat(counts_to_bounds(counts)[item_bounds[:-1]], np.diff(item_bounds))
        ):
            yield all_hit_pos[concat_ranges(starts[chunk], counts[chunk])], np.repeat(
                seed_pos[chunk], counts[chunk]
            )

    def _sizes(self, item_idx: np.ndarray) -> np.ndarray:
        return self.bounds[item_idx + 1] - self.bounds[item_idx]


def _encode_occurrence_keys(word_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Encode word occurrences as int64 keys that sort by word id, then by position."""
    return (word_ids.astype(np.int64) << 32) + positions


def _split_offsets(offsets: np.ndarray) -> list[slice]:
    """Return slices that split the ascending `offsets` at multiples of `_CHUNK_SIZE`."""
    return [
        slice(*span) for span in pairwise(run_bounds(offsets // _CHUNK_SIZE).tolist())
    ]


def _build_seeded_items(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return each distinct `item` with its `item_id`, text size in `bytes` and ordered `words`.

    Each word has a `token` and the `seed_length` of the seed starting there, or 0 if there is none.
    """
    items = benchmark.select(F.col("item_id").cast("long"), _valid_text()).distinct()
    tokens = map_texts(_hash_tokens, "array<bigint>", F.col("text")).alias("tokens")
    unspaced_count = F.regexp_count("text", F.lit(_UNSPACED_LETTER)).alias("unspaced")
    items = items.select(
        "item_id", F.octet_length("text").alias("bytes"), unspaced_count, tokens
    )
    items = items.withColumns(
        {"item": F.monotonically_increasing_id(), "size": F.size("tokens")}
    )
    items = checkpoint(items)
    words = items.select("*", F.posexplode("tokens").alias("place", "token")).drop(
        "tokens"
    )
    is_long = (F.col("size") >= rule.least_words) | (
        F.col("unspaced") >= rule.sure_words
    )
    is_rare = F.sum("bits").over(Window.partitionBy("item")) >= rule.seed_bits
    words = _with_surprisal(words, documents).withColumn(
        "is_telling", is_long | is_rare
    )
    seeded = _with_seed_lengths(words.filter("is_telling"), rule)
    sorted_words = F.sort_array(
        F.collect_list(F.struct("place", "token", "seed_length"))
    )
    return seeded.groupBy("item", "item_id", "bytes").agg(sorted_words.alias("words"))


def _with_surprisal(words: DataFrame, documents: DataFrame) -> DataFrame:
    """Add a `bits` column with the unigram surprisal of each `token` in the corpus."""
    slots = (
        words.select(F.pmod("token", F.lit(_WORD_SLOTS)))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    )
    is_benchmark_slot = np.zeros(_WORD_SLOTS, bool)
    is_benchmark_slot[slots] = True

    def tokenize_and_mask(texts: pa.Array) -> np.ndarray:
        tokens = _normalize_words(texts).hashes()
        return tokens * is_benchmark_slot[tokens.view(np.int64) & (_WORD_SLOTS - 1)]

    counts = checkpoint(
        count_tokens(documents.select(_valid_text()), tokenize_and_mask)
    )
    total_tokens = counts.select(F.zeroifnull(F.sum("uses"))).scalar()
    surprisal = F.log2((total_tokens + 1) / (F.zeroifnull("uses") + 1))
    return (
        lookup(words, counts, ["token"], "left")
        .withColumn("bits", surprisal)
        .drop("uses")
    )


def _with_seed_lengths(words: DataFrame, rule: LeakRule) -> DataFrame:
    """Add the `seed_length` of the shortest rare seed starting at each word, or 0 if none."""
    lookahead = (
        Window.partitionBy("item")
        .orderBy("place")
        .rowsBetween(0, rule.longest_seed - 1)
    )
    ngrams = words.withColumns(
        {
            "run": F.collect_list("token").over(lookahead),
            "bits": F.collect_list("bits").over(lookahead),
        }
    )

    def is_seed(length: Column) -> Column:
        surprisal = F.aggregate(
            F.slice("bits", 1, length), F.lit(0.0), lambda acc, x: acc + x
        )
        is_max_length = length == F.least("size", F.lit(rule.longest_seed))
        return is_max_length | ((length > 1) & (surprisal >= rule.seed_bits))

    min_length = F.array_min(F.filter(F.sequence(F.lit(1), F.size("run")), is_seed))
    return ngrams.withColumn("seed_length", F.zeroifnull(min_length)).drop(
        "run", "bits"
    )


def _split_into_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the items into blocks of at most `block_bytes` of text plus one item."""
    with_offsets = with_preceding(
        checkpoint(items), [], ["item"], sums={"offset": "bytes"}
    )
    block_col = F.floor(F.col("offset") / block_bytes).alias("block")
    blocks = checkpoint(with_offsets.select("item_id", "words", block_col))
    block_ids = sorted(blocks.select("block").distinct().collect())
    return [blocks.filter(F.col("block") == block_id) for (block_id,) in block_ids]


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty()).alias("text")


def _normalize_words(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    return Words.of(normalized, string.punctuation.encode())


def _hash_tokens(texts: pa.Array) -> pa.Array:
    words = _normalize_words(texts)
    return to_list_array(words.hashes().view(np.int64), words.bounds)
