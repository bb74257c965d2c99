"""Write and read a corpus as a single stream of token ids in range-coded blocks.

The stream is a directory of Parquet files, so Spark commits each exactly once on any file system.
Each file holds one `shard`, a range of document ids, with one row per block of whole documents:

    shard, start   the shard number and the block's token offset within the shard
    n_ids          the number of token ids in the block
    doc_ids, sizes the block's document ids in order, and the token count of each
    block          the token ids in `range_coder` format; each block can be decoded independently
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from table_publish.llm.documents import iter_chunks, text_or_empty
from table_publish.llm.range_coder import (
    CorruptBlockError,
    decode_block,
    encode_block,
    ids_checksum,
)
from table_publish.llm.tokenizing import TextEncoder
from table_publish.llm.words import to_binary_array, counts_to_bounds

Batches = Iterable[pa.RecordBatch]

_BLOCKS_SCHEMA = "shard int, start long, n_ids long, doc_ids array<long>, sizes array<long>, block binary"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"

# Blocks are large and already compressed, and readers load one row group into memory at a time.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = 2**22,
) -> None:
    """Tokenize every text, append `end_id`, and write the ids in ascending `doc_id` order.

    `path` must not exist yet. `tokenizer_file` is in the tokenizers library's format and is read
    only on the driver. A block is flushed after the chunk that brings it to `block_ids` tokens.

    A text with no tokens produces only `end_id`. Every row is written, including duplicates. Null
    ids sort last, and rows that share an id are ordered by a hash of their text.
    """
    spark = documents.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def encode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            # A task gets one core, but tokenizers defaults to a thread per core on the host.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast_state.value["encoder"] = TextEncoder(
                broadcast_state.value["definition"]
            )
        buffer = _BlockBuffer()
        for chunk in iter_chunks(batches, min(block_ids, 2**19)):
            ids, bounds = broadcast_state.value["encoder"].encode(chunk["text"])
            buffer.add(chunk, np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1)
            if buffer.size >= block_ids:
                yield buffer.close()
        if buffer.size:
            yield buffer.close()

    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    valid_text = F.make_valid_utf8("text").alias("text")
    shards = sorted_texts.select(
        F.spark_partition_id().alias("shard"), "doc_id", valid_text
    )
    shards.mapInArrow(encode_partition, _BLOCKS_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode and verify all blocks, returning one row per document.

    `start` is the document's token offset in the stream, and `n_tokens` its token count, including
    the end id. `ids` holds the tokens as little-endian, unsigned 32-bit integers, and `ids_crc32`
    is the checksum of those bytes. If `with_ids` is false, the `ids` column is omitted.
    """
    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(path)
    # One row per file, so this is smaller than the file listing Spark already holds in memory.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shard_offset = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    with_offsets = blocks.join(
        F.broadcast(shards.select("shard", shard_offset.alias("before"))), "shard"
    )
    with_offsets = with_offsets.select(
        (F.col("before") + F.col("start")).alias("start"), *blocks.columns[3:]
    )
    schema = StructType.fromDDL(
        _DOCUMENTS_SCHEMA + (", ids binary" if with_ids else "")
    )

    def decode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            documents.select(schema.names) for documents in _decode_batches(batches)
        )

    return with_offsets.mapInArrow(decode_partition, schema)


class _BlockBuffer:
    """Buffers one shard's tokenized documents until they are flushed as a block."""

    def __init__(self) -> None:
        self.size = self._start = 0
        self._parts: list[tuple[list, np.ndarray, np.ndarray]] = []

    def add(
        self, documents: pa.RecordBatch, ids: np.ndarray, sizes: np.ndarray
    ) -> None:
        self._shard = documents["shard"][0].as_py()
        self._parts.append((documents["doc_id"].to_pylist(), ids, sizes))
        self.size += len(ids)

    def close(self) -> pa.RecordBatch:
        doc_ids, ids, sizes = zip(*self._parts)
        ids, self._parts = np.concatenate(ids), []
        row = {
            "shard": pa.array([self._shard], pa.int32()),
            "start": [self._start],
            "n_ids": [self.size],
            "doc_ids": pa.array([sum(doc_ids, [])], pa.list_(pa.int64())),
            "sizes": [np.concatenate(sizes)],
            "block": [encode_block(ids)],
        }
        self._start, self.size = self._start + self.size, 0
        return pa.record_batch(row)


def _decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_start, doc_ids, sizes, block in zip(*batch.columns):
            ids, bounds = decode_block(block.as_py()), counts_to_bounds(
                sizes.values.to_numpy()
            )
            if bounds[-1] != len(ids):
                raise CorruptBlockError(
                    "the documents' sizes do not add up to that of their block"
                )
            checksums = [
                ids_checksum(ids[start:end]) for start, end in pairwise(bounds.tolist())
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": block_start.as_py() + bounds[:-1],
                    "n_tokens": sizes.values,
                    "ids_crc32": checksums,
                    "ids": to_binary_array(
                        ids.astype("<u4", copy=False).view(np.uint8), 4 * bounds
                    ),
                }
            )
