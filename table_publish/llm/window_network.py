"""A small neural network that predicts a token's class from the classes in its context window.

The context embeddings feed one hidden layer. The output is a two-level hierarchical softmax, first
over groups of classes and then within the group, which takes 64 exponentials instead of 1,024. All
matrices hold one example per column.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

GROUPS = GROUP_SIZE = 32
CLASSES = GROUPS * GROUP_SIZE

# The class of the positions before a text's first token and after its last.
PADDING_CLASS = CLASSES

# Multi-pass operations process their values in blocks that fit in the CPU cache.
_BLOCK_VALUES = 2**16

# Matrix products over this many examples are small enough for BLAS to skip copying the operands.
_STRIP_EXAMPLES = 256


class NetworkShape(NamedTuple):
    """The number of context tokens per side, the embedding size and the hidden layer size."""

    reach: int = 2
    embedding: int = 16
    hidden: int = 32


class WindowNetwork:
    """A network whose weights are views of one flat array, `values`, exchanged during training."""

    def __init__(self, shape: NetworkShape, values: np.ndarray | None = None):
        param_shapes = [
            (CLASSES + 1, shape.embedding),
            (shape.hidden, 2 * shape.reach * shape.embedding),
            (shape.hidden, 1),
            (GROUPS, shape.hidden + 1),
            (GROUPS, GROUP_SIZE, shape.hidden + 1),
        ]
        ends = np.cumsum([math.prod(dims) for dims in param_shapes])
        self.shape = shape
        self.values = np.zeros(ends[-1], np.float32) if values is None else values
        params = (
            param.reshape(dims)
            for param, dims in zip(np.split(self.values, ends), param_shapes)
        )
        (
            self._embeddings,
            self._to_hidden,
            self._bias,
            self._to_group,
            self._to_member,
        ) = params

    @classmethod
    def untrained(
        cls, shape: NetworkShape, class_counts: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Initialise a network that predicts the class priors regardless of context."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        network._embeddings[:] = rng.normal(0, 0.3, network._embeddings.shape)
        fan_in = network._to_hidden.shape[1]
        network._to_hidden[:] = rng.normal(
            0, math.sqrt(2 / fan_in), network._to_hidden.shape
        )
        counts = class_counts.reshape(GROUPS, GROUP_SIZE) + 0.5
        network._to_group[:, -1] = np.log(counts.sum(axis=1) / counts.sum())
        network._to_member[:, :, -1] = np.log(
            counts / counts.sum(axis=1, keepdims=True)
        )
        return network

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target class, given its row of `contexts`."""
        batch = _Batch(contexts, targets)
        group_softmax, member_softmax = self._choices(batch, self._hidden(batch))
        log_probs = np.empty(len(targets), np.float32)
        log_probs[batch.order] = (
            group_softmax.log_probabilities() + member_softmax.log_probabilities()
        )
        return log_probs

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood with respect to `values`."""
        batch = _Batch(contexts, targets)
        grads = WindowNetwork(self.shape, np.zeros_like(self.values))
        hidden_error = self._hidden_error(batch, grads)
        grads._bias[:, 0] = hidden_error.sum(axis=1)
        grads._to_hidden[:] = hidden_error @ self._inputs(batch.contexts)
        for block in _block_slices(len(targets), self._to_hidden.shape[1]):
            input_error = (
                _split_into_strips(hidden_error[:, block]).mT @ self._to_hidden
            )
            _scatter_add(grads._embeddings, batch.contexts[block], input_error)
        return grads.values

    def _inputs(self, contexts: np.ndarray) -> np.ndarray:
        return self._embeddings.take(contexts, axis=0).reshape(len(contexts), -1)

    def _hidden(self, batch: _Batch) -> np.ndarray:
        hidden = np.empty((self.shape.hidden + 1, len(batch.order)), self.values.dtype)
        # The last hidden unit is always 1 and acts as the bias input of the output layers.
        hidden[-1] = 1
        activations = hidden[:-1]
        for block in _block_slices(len(batch.order), self._to_hidden.shape[1]):
            _matmul_by_strips(
                self._to_hidden,
                self._inputs(batch.contexts[block]).T,
                activations[:, block],
            )
        activations += self._bias
        np.maximum(activations, np.zeros_like(activations[0]), out=activations)
        return hidden

    def _choices(self, batch: _Batch, hidden: np.ndarray) -> tuple[_Softmax, _Softmax]:
        """Compute the softmax over groups and the softmax within each target's group."""
        group_softmax = _Softmax(
            _matmul_by_strips(self._to_group, hidden), batch.group_of
        )
        member_logits = np.empty((GROUP_SIZE, len(batch.order)), hidden.dtype)
        for group, span in batch.groups:
            np.matmul(
                self._to_member[group], hidden[:, span], out=member_logits[:, span]
            )
        return group_softmax, _Softmax(member_logits, batch.member_of)

    def _hidden_error(self, batch: _Batch, grads: WindowNetwork) -> np.ndarray:
        """Backpropagate through the output layers, writing their gradients to `grads`."""
        hidden = self._hidden(batch)
        group_error, member_error = (
            softmax.error() for softmax in self._choices(batch, hidden)
        )
        hidden_error = np.empty_like(hidden[:-1])
        for group, span in batch.groups:
            error = member_error[:, span]
            np.matmul(error, hidden[:, span].T, out=grads._to_member[group])
            np.matmul(
                self._to_member[group, :, :-1].T, error, out=hidden_error[:, span]
            )
        grads._to_group[:] = group_error @ hidden.T
        hidden_error += _matmul_by_strips(self._to_group[:, :-1].T, group_error)
        hidden_error *= hidden[:-1] > 0
        return hidden_error


class _Batch:
    """Examples sorted by target, so that each of the `groups` needs only one matrix product."""

    def __init__(self, contexts: np.ndarray, targets: np.ndarray):
        self.order = np.argsort(targets, kind="stable")
        self.contexts = contexts.take(self.order, axis=0).astype(np.intp)
        targets = targets.take(self.order).astype(np.intp)
        self.group_of = targets // GROUP_SIZE
        self.member_of = targets - self.group_of * GROUP_SIZE
        bounds = np.searchsorted(self.group_of, np.arange(GROUPS + 1)).tolist()
        self.groups = [
            (group, slice(*span)) for group, span in enumerate(pairwise(bounds))
        ]


class _Softmax:
    """A column-wise softmax that overwrites `logits` in place."""

    def __init__(self, logits: np.ndarray, target_rows: np.ndarray):
        self._chosen = target_rows * logits.shape[1] + np.arange(logits.shape[1])
        logits -= logits.max(axis=0)
        self._chosen_logits = logits.take(self._chosen)
        for block in _block_slices(*logits.shape):
            _approx_exp_inplace(logits[block])
        self._odds = logits
        self._totals = self._odds.sum(axis=0)

    def log_probabilities(self) -> np.ndarray:
        return self._chosen_logits - np.log(self._totals)

    def error(self) -> np.ndarray:
        """Return probabilities minus one-hot targets. Overwrites `_odds`, so call only once."""
        error = np.divide(self._odds, self._totals, out=self._odds)
        error.ravel()[self._chosen] -= 1
        return error


def _block_slices(num_rows: int, width: int) -> list[slice]:
    """Split `num_rows` rows of `width` values into blocks. The last includes the remainder."""
    step = math.ceil(_BLOCK_VALUES / width)
    return [
        slice(*span)
        for span in pairwise([0, *range(step, num_rows - step + 1, step), num_rows])
    ]


def _split_into_strips(matrix: np.ndarray) -> np.ndarray:
    """View the columns as a stack of equal strips, or as one strip if they do not divide evenly."""
    num_strips, remainder = divmod(matrix.shape[1], _STRIP_EXAMPLES)
    return matrix.reshape(len(matrix), 1 if remainder else num_strips, -1).swapaxes(
        0, 1
    )


def _matmul_by_strips(
    weights: np.ndarray, inputs: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute `weights @ inputs`, one strip of columns at a time."""
    out = (
        np.empty((len(weights), inputs.shape[1]), inputs.dtype) if out is None else out
    )
    strips = _split_into_strips(inputs)
    if len(strips) > 1:
        # Column-major weights are efficient for BLAS regardless of the strips' memory layout.
        weights = np.asfortranarray(weights)
    np.matmul(weights, strips, out=_split_into_strips(out))
    return out


def _scatter_add(
    table: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    """Add `updates`, in order, to `table` at `row_indices`, which may contain duplicates."""
    if table.shape[1] % 2 == 0:
        # View adjacent pairs as complex numbers to halve the number of indexed additions.
        complex_dtype = np.result_type(table, np.complex64)
        table = table.view(complex_dtype)
        updates = updates.view(complex_dtype)
    flat_indices = np.arange(table.size).reshape(table.shape).take(row_indices, axis=0)
    np.add.at(table.ravel(), flat_indices.ravel(), updates.ravel())


def _approx_exp_inplace(values: np.ndarray) -> None:
    """Approximate `exp` in place for non-positive values, with an error below 1e-5.

    Raises a truncated Taylor series to the 32nd power. Multiplication is vectorised on every CPU,
    while `np.exp` is not.
    """
    if values.min() < -50:
        np.maximum(values, np.full(values.shape[1], -50, values.dtype), out=values)
    series = values * (1 / (math.factorial(4) * 32**4))
    for power in (3, 2):
        series += 1 / (math.factorial(power) * 32**power)
        series *= values
    series += 1 / 32
    values *= series
    values += 1
    for _ in range(5):
        values *= values
