"""Find and replace text spans in roughly linear time, using only Spark SQL functions.

A span is a struct of zero-based code point offsets: `start` (inclusive) and `end` (exclusive).
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and apply `func`. Spark would recompute it per reference in a lambda."""
    return F.transform(F.array(value), lambda computed: func(computed))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride at each step (Hillis-Steele)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(initial: Column) -> Column:
        max_exponent = F.log2(F.greatest(F.size(initial), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), initial, scan_step)

    return evaluate_once(values, scan)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with a `value` field."""

    def to_spans(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(
            values,
            prefix_scan(lengths, operator.add),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def preceding_max_ends(spans: Column) -> Column:
    """Return the running maximum `end` before each of the sorted `spans` and after the last."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def extract_gaps(text: Column, spans: Column) -> Column:
    """Return the gap text before each of the sorted `spans` and after the last. Spans may overlap."""

    def slice_gaps(characters: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            size = F.greatest(end - start, F.lit(0))
            return F.array_join(F.slice(characters, start + 1, size), "")

        ends = F.array_append(spans["start"], F.size(characters))
        return F.zip_with(preceding_max_ends(spans), ends, substring)

    return evaluate_once(F.split(text, ""), slice_gaps)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted `spans` with its `replacement` field."""
    segments = F.zip_with(
        extract_gaps(text, spans),
        spans["replacement"],
        lambda gap, repl: F.concat_ws("", gap, repl),
    )
    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(segments, ""))
