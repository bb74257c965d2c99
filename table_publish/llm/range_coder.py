"""Compress a block of token ids with an adaptive, context-mixing range coder.

Three models predict each id. Order 0 tracks the frequency of every id seen so far. Orders 1 and 2
each predict the next id from the previous one or two ids, with a confidence score. Their mixture
drives an arithmetic coder, with weights learned from the hit rate at each confidence level.

A block is split into lanes that share the models and advance in lockstep, so one vectorized numpy
call codes thousands of ids. The models are reset for every block. Block layout (little-endian):

    "TKR1", then as uint32: id count, lane count, alphabet size in bytes, CRC-32 of the uint32 ids
    the alphabet: the block's distinct ids, delta-encoded as uint32 and zlib-compressed
    the number of digits in each lane, as uint16
    the lanes' digits, as uint32
    CRC-32 of all preceding bytes, as uint32
"""

from __future__ import annotations

import struct
import zlib
from itertools import product

import numpy as np

_MAGIC = b"TKR1"
_HEADER, _TRAILER = "<4s4I", "<I"

_IDS_PER_LANE = 500
_DIGIT_BITS = 32
_DIGIT_BASE = np.uint64(2**_DIGIT_BITS)
_FULL_RANGE = np.uint64(2**64 - 1)

_WEIGHT_BITS = 8
_MAX_FREQUENCY_BITS = 22
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = 2**_CONFIDENCE_BITS - 1
_ORDER_2_BITS = 18
_STEPS_PER_UPDATE = 64

_TILE_SIZE = 128


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress unsigned 32-bit ids. There must be fewer than 2 million distinct values."""
    num_lanes = -(-len(ids) // _IDS_PER_LANE)
    num_steps = _step_count(len(ids), num_lanes)
    steps = _transpose_tiled(
        np.append(ids, ids[: num_lanes * num_steps - len(ids)]).reshape(
            num_lanes, num_steps
        )
    )
    is_used = np.zeros(int(ids.max(initial=0)) + 1, bool)
    for step in steps:
        is_used[step.astype(np.intp)] = True
    alphabet = np.flatnonzero(is_used)
    id_to_symbol = np.cumsum(is_used, dtype=_symbol_dtype(len(alphabet))) - is_used

    model = _MixtureModel(len(alphabet), num_lanes)
    encoder = _Encoder(num_lanes, len(steps))
    for step in steps:
        symbols = _look_up(id_to_symbol, step)
        model.predict()
        model.learn(symbols)
        encoder.narrow(*model.interval(symbols), model.bits)

    digits, sizes = encoder.finish()
    deltas = zlib.compress(np.diff(alphabet, prepend=0).astype("<u4"))
    header = struct.pack(
        _HEADER, _MAGIC, len(ids), num_lanes, len(deltas), ids_checksum(ids)
    )
    block = b"".join([header, deltas, sizes.astype("<u2"), digits.astype("<u4")])
    return block + struct.pack(_TRAILER, zlib.crc32(block))


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids, or raise `CorruptBlockError` if validation fails."""
    content, trailer = block[:-4], block[-4:]
    if not content.startswith(_MAGIC) or trailer != struct.pack(
        _TRAILER, zlib.crc32(content)
    ):
        raise CorruptBlockError("the block's bytes do not match their checksum")
    _, num_ids, num_lanes, alphabet_bytes, checksum = struct.unpack_from(
        _HEADER, content
    )
    body = memoryview(content)[struct.calcsize(_HEADER) :]
    alphabet = np.frombuffer(zlib.decompress(body[:alphabet_bytes]), "<u4").cumsum(
        dtype=np.uint32
    )
    sizes = np.frombuffer(body, "<u2", num_lanes, alphabet_bytes)
    digits = np.frombuffer(body, "<u4", -1, alphabet_bytes + sizes.nbytes)

    steps = np.empty((_step_count(num_ids, num_lanes), num_lanes), np.uint32)
    model = _MixtureModel(len(alphabet), num_lanes)
    decoder = _Decoder(digits, sizes)
    for step in steps:
        model.predict()
        symbols = model.symbols_at(decoder.targets(model.bits))
        model.learn(symbols)
        decoder.narrow(*model.interval(symbols))
        step[:] = _look_up(alphabet, symbols)

    ids = _transpose_tiled(steps).ravel()[:num_ids]
    if ids_checksum(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def ids_checksum(ids: np.ndarray) -> int:
    """Compute the CRC-32 of ids as little-endian, unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def _step_count(num_ids: int, num_lanes: int) -> int:
    return -(-num_ids // max(num_lanes, 1))


def _symbol_dtype(symbols: int) -> type:
    """Return the narrowest dtype that fits a symbol packed with its confidence bits."""
    return np.uint16 if symbols << _CONFIDENCE_BITS <= 2**16 else np.uint32


def _transpose_tiled(matrix: np.ndarray) -> np.ndarray:
    """Transpose a matrix in tiles that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for origin in product(*(range(0, size, _TILE_SIZE) for size in result.shape)):
        tile = tuple(slice(start, start + _TILE_SIZE) for start in origin)
        result[tile] = matrix.T[tile]
    return result


def _look_up(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather from a flat table. Indices must be in bounds, where "wrap" is the fastest mode."""
    return table.take(indices, mode="wrap")


class _SuccessorPredictor:
    """Predicts each context's next symbol by running majority vote; the margin is its confidence."""

    def __init__(self, num_contexts: int, symbols: int):
        self._entries = np.zeros(num_contexts, _symbol_dtype(symbols))

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts = contexts
        entries = self._current = _look_up(self._entries, contexts)
        self.symbols = entries >> _CONFIDENCE_BITS
        self.confidence = entries.astype(np.uint8) & _MAX_CONFIDENCE

    def learn(self, symbols: np.ndarray) -> np.ndarray:
        """Update the votes and return a hit mask. If lanes share a context, the last write wins."""
        is_hit = self.symbols == symbols
        is_empty = self.confidence == 0
        gains_vote = is_hit | is_empty
        increment = gains_vote & (self.confidence != _MAX_CONFIDENCE)
        entries = symbols - self.symbols
        entries *= is_empty
        entries *= 2**_CONFIDENCE_BITS
        entries += self._current
        entries += (increment.view(np.int8) - (~gains_vote).view(np.int8)).astype(
            entries.dtype
        )
        self._entries[self._contexts] = entries
        return is_hit


class _MixtureModel:
    """Models each lane's next symbol as integer frequencies out of `2**bits`.

    A symbol's interval is its order-0 interval, scaled by that order's weight, and widened by the
    weight of each higher order that predicts it. Integer-only arithmetic keeps the intervals
    deterministic across platforms.
    """

    def __init__(self, symbols: int, num_lanes: int):
        self._frequency_bits = min(symbols.bit_length() + 5, _MAX_FREQUENCY_BITS)
        self.bits = self._frequency_bits + _WEIGHT_BITS
        self._counts = np.ones(symbols, np.int64)
        self._orders = _SuccessorPredictor(symbols, symbols), _SuccessorPredictor(
            2**_ORDER_2_BITS, symbols
        )
        self._last = self._before_last = np.zeros(num_lanes, np.uint32)
        self._last_places = np.zeros(num_lanes, np.intp)
        # Hit counts per state (both confidences, agreement flag): neither, order 1, order 2, both.
        self._outcomes = np.zeros((2 ** (2 * _CONFIDENCE_BITS + 1), 4), np.int64)
        self._steps = 0

    def predict(self) -> None:
        if self._steps.bit_count() <= 1 or self._steps % _STEPS_PER_UPDATE == 0:
            self._update_tables()
        order_1, order_2 = self._orders
        bigram_hashes = self._before_last * 0x10DCD
        bigram_hashes += self._last
        bigram_hashes *= 0x9E3779B1
        bigram_hashes >>= 32 - _ORDER_2_BITS
        order_1.predict(self._last_places)
        order_2.predict(bigram_hashes.astype(np.intp))
        confidences = order_1.confidence * 2**_CONFIDENCE_BITS + order_2.confidence
        orders_agree = (order_1.symbols == order_2.symbols).view(np.uint8)
        self._state = confidences + confidences + orders_agree
        packed_weights = _look_up(self._weights, self._state)
        self._bonuses = packed_weights >> _WEIGHT_BITS, packed_weights & (
            2**_WEIGHT_BITS - 1
        )
        self._scale = 2**_WEIGHT_BITS - np.add(*self._bonuses, out=packed_weights)
        for bonus in self._bonuses:
            bonus <<= self._frequency_bits

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval under the latest prediction."""
        indices = symbols.astype(np.intp)
        starts = _look_up(self._order_0, indices)
        sizes = _look_up(self._order_0[1:], indices)
        sizes -= starts
        sizes *= self._scale
        starts *= self._scale
        for order, bonus in zip(self._orders, self._bonuses):
            starts += bonus * (order.symbols < symbols)
            sizes += bonus * (order.symbols == symbols)
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Map targets to symbols by subtracting the bonuses and inverting the order-0 CDF."""
        if self._symbol_of_part is None:
            symbols = np.arange(
                len(self._counts), dtype=_symbol_dtype(len(self._counts))
            )
            self._symbol_of_part = np.repeat(symbols, np.diff(self._order_0))
        order_1, order_2 = self._orders
        order_2_is_first = order_2.symbols < order_1.symbols
        offsets = (
            self._bonuses[1] * order_2_is_first,
            self._bonuses[0] * ~order_2_is_first,
        )
        base_targets = targets.copy()
        for order, bonus, offset in zip(self._orders, self._bonuses, offsets):
            bonus_start = _look_up(self._order_0, order.symbols)
            bonus_start *= self._scale
            bonus_start += offset
            excess = np.maximum(targets, bonus_start)
            excess -= bonus_start
            base_targets -= np.minimum(excess, bonus, out=excess)
        slots = base_targets.view(np.uint32) // self._scale.view(np.uint32)
        return self._symbol_of_part.take(slots, mode="clip")

    def learn(self, symbols: np.ndarray) -> None:
        hits_1, hits_2 = (order.learn(symbols).view(np.uint8) for order in self._orders)
        self._before_last, self._last = self._last, symbols.astype(np.uint32)
        self._last_places = symbols.astype(np.intp)
        np.add.at(self._counts, self._last_places, 1)
        outcomes = self._state * np.uint16(4)
        outcomes += hits_2 + hits_2 + hits_1
        self._outcomes += np.bincount(outcomes, minlength=self._outcomes.size).reshape(
            -1, 4
        )
        self._steps += 1

    def _update_tables(self) -> None:
        """Recompute the order-0 frequencies and mixture weights from the current counts."""
        spare_slots = 2**self._frequency_bits - len(self._counts)
        sizes = 1 + self._counts * spare_slots // self._counts.sum()
        # Cumulative frequencies: each symbol's interval ends where the next one starts.
        self._order_0, self._symbol_of_part = (
            np.append(0, sizes).cumsum(dtype=np.int32),
            None,
        )

        # Split the credit when both orders hit. Order 0 always keeps a nonzero weight.
        credit = 2 * self._outcomes[:, 1:3].T + self._outcomes[:, 3]
        weights = credit * (2**_WEIGHT_BITS - 1) // (2 * self._outcomes.sum(axis=1) + 2)
        self._weights = (weights[0] << _WEIGHT_BITS | weights[1]).astype(np.int32)


class _Encoder:
    """One 64-bit range encoder per lane. Each digit holds its carry in bit 32 until `finish`."""

    def __init__(self, num_lanes: int, num_steps: int):
        self._low, self._low_at_last_digit = np.zeros((2, num_lanes), np.uint64)
        self._range = np.full(num_lanes, _FULL_RANGE)
        self._digits = np.zeros((num_steps + 1, num_lanes), np.uint64)
        self._sizes = np.zeros(num_lanes, np.intp)

    def narrow(self, starts: np.ndarray, sizes: np.ndarray, bits: int) -> None:
        self._range >>= bits
        self._low += self._range * starts
        self._range *= sizes
        self._shift_out(np.flatnonzero(self._range < _DIGIT_BASE))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the digits in lane order and the count per lane. Lanes may be zero-padded."""
        self._low += _DIGIT_BASE - 1
        self._shift_out(np.arange(len(self._low)))
        digits = self._digits[: self._sizes.max(initial=0)]
        for i in range(len(digits) - 1, 0, -1):
            digits[i - 1] += digits[i] >> _DIGIT_BITS
        return digits.T[np.arange(len(digits)) < self._sizes[:, None]], self._sizes

    def _shift_out(self, lanes: np.ndarray) -> None:
        low = _look_up(self._low, lanes)
        write_pos = _look_up(self._sizes, lanes)
        carry = (low < _look_up(self._low_at_last_digit, lanes)) * _DIGIT_BASE
        self._digits.ravel()[write_pos * len(self._low) + lanes] = (
            carry | low >> _DIGIT_BITS
        )
        self._sizes[lanes] = write_pos + 1
        self._low[lanes] = self._low_at_last_digit[lanes] = low << _DIGIT_BITS
        self._range[lanes] <<= _DIGIT_BITS


class _Decoder:
    """Mirrors `_Encoder`, tracking each lane's code value as an offset from the lower bound."""

    def __init__(self, digits: np.ndarray, sizes: np.ndarray):
        ends = np.cumsum(sizes, dtype=np.intp)
        self._digits = np.insert(digits, ends, 0)
        starts = ends - sizes + np.arange(len(sizes))
        self._code = (
            self._digits[starts].astype(np.uint64) << _DIGIT_BITS
            | self._digits[starts + 1]
        )
        self._next = starts + 2
        self._range = np.full(len(sizes), _FULL_RANGE)

    def targets(self, bits: int) -> np.ndarray:
        self._part = self._range >> bits
        return (self._code // self._part).astype(np.int32)

    def narrow(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        self._code -= self._part * starts
        self._range = self._part * sizes
        lanes = np.flatnonzero(self._range < _DIGIT_BASE)
        code = _look_up(self._code, lanes)
        read_pos = _look_up(self._next, lanes)
        self._code[lanes] = code << _DIGIT_BITS | self._digits.take(
            read_pos, mode="clip"
        )
        self._next[lanes] = read_pos + 1
        self._range[lanes] <<= _DIGIT_BITS
