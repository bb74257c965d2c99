"""Helpers to process document text with NumPy in small chunks and map the results back to rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sized so that the arrays built from one chunk fit in the CPU cache.
_CHUNK_BYTES = 2**19


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a non-null key from `doc_id` and the text hash. Only duplicate rows share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def pack_keyed_rows(documents: DataFrame) -> DataFrame:
    """Pack each row into `key` and `row` structs to avoid name collisions with helper columns."""
    return documents.select(row_key().alias("key"), F.struct("*").alias("row"))


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply `func` to chunks of texts as an Arrow UDF. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk_slice]) for chunk_slice in get_chunk_slices(texts)]
        )

    # Mark the UDF nondeterministic so the optimizer does not copy it into a filter and run it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text)


def count_tokens(
    documents: DataFrame, tokenize: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return each `token` (a 64-bit hash from `tokenize`) in `text`, with its count as `uses`."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large_chunk in iter_chunks(batches, 16 * _CHUNK_BYTES):
            token_arrays = [
                tokenize(chunk["text"]) for chunk in iter_chunks([large_chunk])
            ]
            tokens, counts = np.unique(np.concatenate(token_arrays), return_counts=True)
            yield pa.record_batch({"token": tokens.view(np.int64), "uses": counts})

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "token long, uses long"
    )
    return partial_counts.groupBy("token").agg(F.sum("uses").alias("uses"))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of roughly `chunk_bytes`, measured on the `text` column."""
    for batch in batches:
        yield from (
            batch[chunk_slice]
            for chunk_slice in get_chunk_slices(batch["text"], chunk_bytes)
        )


def iter_chunks_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Split batches sorted by `key` into chunks, keeping rows with the same key together."""
    buffer: list[pa.RecordBatch] = []
    for chunk in filter(len, iter_chunks(batches)):
        keys = chunk[key].to_numpy()
        if last_group_start := np.searchsorted(keys, keys[-1]):
            yield pa.concat_batches([*buffer, chunk[:last_group_start]])
            buffer = []
        buffer.append(chunk[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def get_chunk_slices(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> list[slice]:
    """Return slices that split `texts` into chunks of at most `chunk_bytes` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 64
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in pairwise(bounds)]
