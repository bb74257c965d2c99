"""Encode texts as token ids with the tokenizers library, caching the result for each word.

Caching is valid only for tokenizers that drop whitespace, encode words independently and mark word
ends. Other tokenizers fall back to encoding whole texts. Both paths produce the same ids.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import chain, compress, filterfalse

import numpy as np
import pyarrow as pa
from tokenizers import Encoding, Tokenizer

from table_publish.llm.letter_words import LetterWords
from table_publish.llm.words import Words, counts_to_bounds, concat_ranges, mix64

Encoded = tuple[np.ndarray, np.ndarray]

# A word's cache key is its bytes padded with 0xFF, which never occurs in UTF-8.
_KEY_BYTES = 24
_PADDING_MASKS = (np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8))).view(
    np.uint64
)
_EMPTY_SLOT = _PADDING_MASKS[0, 0]

_SLOT_BITS = 21
_MAX_WORDS = 2**_SLOT_BITS * 2 // 3
_MAX_WORDS_AT_ONCE = 2**_SLOT_BITS // 4

# Trailing punctuation after a letter is encoded separately, so the word needs only one cache entry.
_PUNCTUATION = ".,;:!?"
_IS_STOP, _IS_LETTER = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (_PUNCTUATION, string.ascii_letters)
)

_WORDS_PER_CALL = 256

_PROBE_TEXTS = [
    " New  York's\tlaw.\nIt costs 1,200.50 €, or (so) they say...\r\n\n",
    "a. b, c; d: e! f? İ ΟΔΟΣ é ́x 漢字。 <|endoftext|> x\x0by\x0cz w",
]


class TextEncoder:
    """Encodes texts without special tokens. The cache uses about 100 MB and is cleared when full."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._letter_words = LetterWords(self._tokenizer)
        self._forget()
        self.is_wordwise = self._passes_trial()

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the concatenated token ids and per-text bounds. Texts must be valid UTF-8."""
        if self.is_wordwise:
            return self._encode_by_word(texts)
        return self._encode_each(texts.to_pylist())

    def _passes_trial(self) -> bool:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        ids, bounds = self._encode_each(list(_PUNCTUATION))
        if not suffix or np.any(np.diff(bounds) != 1):
            return False
        self._stop_ids = np.zeros(256, np.uint32)
        self._stop_ids[list(_PUNCTUATION.encode())] = ids
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        ] = True
        by_word = self._encode_by_word(pa.array(_PROBE_TEXTS))
        return all(map(np.array_equal, by_word, self._encode_each(_PROBE_TEXTS)))

    def _through_all_steps(self, texts: list[str]) -> list[Encoding]:
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _encode_each(self, texts: list[str]) -> Encoded:
        return _flatten_encodings(self._through_all_steps(texts))

    def _encode_together(self, words: list[str], encode: Callable) -> Encoded:
        """Encode alphabetic words as space-joined text for speed, then split the ids by word."""
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        ids, _ = _flatten_encodings(
            encode([" ".join(words[i : i + _WORDS_PER_CALL]) for i in batch_starts])
        )
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._encode_each(words)
        )

    def _encode_by_word(self, texts: pa.Array) -> Encoded:
        words = Words.of(texts)
        content = words.data.tobytes() + bytes(_KEY_BYTES)
        split_points = range(_MAX_WORDS_AT_ONCE, len(words.starts), _MAX_WORDS_AT_ONCE)
        chunks = zip(
            np.split(words.starts, split_points), np.split(words.ends, split_points)
        )
        ids, counts = map(
            np.concatenate,
            zip(*(self._encode_words(content, *chunk) for chunk in chunks)),
        )
        return ids, counts_to_bounds(counts)[words.bounds]

    def _encode_words(
        self, content: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple:
        """Return the token ids and per-word token counts for the given byte ranges."""
        data = np.frombuffer(content, np.uint8)
        last_bytes = data.take(ends - 1)
        punctuated = np.flatnonzero(_IS_STOP.take(last_bytes))
        punctuated = punctuated[_IS_LETTER.take(data.take(ends[punctuated] - 2))]
        sizes = ends - starts
        sizes[punctuated] -= 1

        entries = self._places(content, starts, sizes)
        counts = entries & 0xFFFFFFFF
        counts[punctuated] += 1
        ids = self._ids.take(concat_ranges(entries >> 32, counts), mode="clip")
        ids[np.cumsum(counts)[punctuated] - 1] = self._stop_ids[last_bytes[punctuated]]
        return ids, counts

    def _places(
        self, content: bytes, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return each word's cache entry (packed `_ids` offset and count), encoding any misses."""
        if self._word_count > _MAX_WORDS or self._id_count > 8 * _MAX_WORDS:
            self._forget()
        windows = np.ndarray(
            len(content) - _KEY_BYTES, f"V{_KEY_BYTES}", content, strides=(1,)
        )
        keys = windows[starts].view(np.uint64).reshape(-1, _KEY_BYTES // 8)
        keys |= _PADDING_MASKS.take(sizes, axis=0, mode="clip")
        slots, entries = self._claim(keys)

        # A word that fills the whole key may be truncated, so it is never cached.
        too_long = np.flatnonzero(sizes >= _KEY_BYTES)
        misses = np.flatnonzero((entries == _EMPTY_SLOT) & (sizes < _KEY_BYTES))
        inserts = misses[np.unique(slots[misses], return_index=True)[1]]
        to_encode = np.concatenate([inserts, too_long])
        new_entries = self._learn(
            _extract_words(content, starts[to_encode], sizes[to_encode])
        )
        self._table[slots[inserts], -1] = new_entries[: len(inserts)]
        entries[misses], entries[too_long] = (
            self._table[slots[misses], -1],
            new_entries[len(inserts) :],
        )
        return entries.view(np.int64)

    def _claim(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find or insert each key by linear probing, and return its slot and cache entry."""

        def keys_differ(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
            return np.logical_or.reduce(
                [rows[:, i] != column for i, column in enumerate(keys.T)]
            )

        hashes = mix64(mix64(keys[:, 0] + keys[:, 2]) + keys[:, 1])
        slots = (hashes >> (64 - _SLOT_BITS)).view(np.int64)
        rows = self._table.take(slots, axis=0)
        entries = rows[:, -1].copy()
        pending = mismatched = np.flatnonzero(keys_differ(rows, keys))
        while len(pending):
            inserts = pending[self._table[slots[pending], 0] == _EMPTY_SLOT]
            self._table[slots[inserts], :-1] = keys[inserts]
            rows = self._table.take(slots[pending], axis=0)
            pending = pending[keys_differ(rows, keys.take(pending, axis=0))]
            slots[pending] = (slots[pending] + 1) % len(self._table)
        entries[mismatched] = self._table[slots[mismatched], -1]
        return slots, entries

    def _learn(self, words: list[str]) -> np.ndarray:
        is_fast_path = np.fromiter(
            map(self._letter_words.letters.issuperset, words), bool
        )
        fast_words, slow_words = (
            list(compress(words, mask.tolist()))
            for mask in (is_fast_path, ~is_fast_path)
        )
        entries = np.empty(len(words), np.int64)
        entries[is_fast_path] = self._store(
            *self._encode_together(fast_words, self._letter_words.encode)
        )
        entries[~is_fast_path] = self._learn_through_all_steps(slow_words)
        self._word_count += len(words)
        return entries

    def _learn_through_all_steps(self, words: list[str]) -> np.ndarray:
        is_alpha = np.fromiter(map(str.isalpha, words), bool)
        alpha_encoded = self._encode_together(
            list(filter(str.isalpha, words)), self._through_all_steps
        )
        entries = np.empty(len(words), np.int64)
        entries[is_alpha] = self._store(*alpha_encoded)
        entries[~is_alpha] = self._store(
            *self._encode_each(list(filterfalse(str.isalpha, words)))
        )
        return entries

    def _store(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        offset, self._id_count = self._id_count, self._id_count + len(ids)
        if self._id_count > len(self._ids):
            self._ids = np.resize(self._ids, self._id_count * 3 // 2)
        self._ids[offset : self._id_count] = ids
        return (offset + bounds[:-1]) << 32 | np.diff(bounds)

    def _forget(self) -> None:
        self._table = np.full((2**_SLOT_BITS, _KEY_BYTES // 8 + 1), _EMPTY_SLOT)
        self._ids = np.zeros(1, np.uint32)
        self._word_count = self._id_count = 0


def _extract_words(content: bytes, starts: np.ndarray, sizes: np.ndarray) -> list[str]:
    delimited = np.frombuffer(content, np.uint8).take(concat_ranges(starts, sizes + 1))
    delimited[np.cumsum(sizes + 1) - 1] = ord(" ")
    return delimited.tobytes().decode().split(" ")[:-1]


def _flatten_encodings(encodings: list[Encoding]) -> Encoded:
    bounds = counts_to_bounds(np.fromiter(map(len, encodings), np.int64))
    ids = chain.from_iterable(encoding.ids for encoding in encodings)
    return np.fromiter(ids, np.uint32, bounds[-1]), bounds
