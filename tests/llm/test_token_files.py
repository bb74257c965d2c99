"""Tests for token IDs: lossless round trips and parity with the reference tokenizer."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from itertools import accumulate, pairwise
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from table_publish.llm.range_coder import CorruptBlockError, decode_block, encode_block
from table_publish.llm.token_files import read_token_files, write_token_files
from table_publish.llm.tokenizing import TextEncoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    make_document_rows,
    generate_text,
)
from tests.support import bag, settings

RNG = np.random.default_rng(0)
BLOCKS = {
    "empty": [],
    "one id": [7],
    "constant": [3] * 5_000,
    "uniform": RNG.integers(0, 300_000, 70_001),
    "skewed": RNG.zipf(1.3, 100_003) % 50_000,
    "periodic": np.arange(30_000) % 17,
}


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bits_per_id(ids: np.ndarray) -> float:
    return 8 * len(encode_block(ids.astype(np.uint32))) / len(ids)


@pytest.mark.parametrize("name", BLOCKS)
def test_block_round_trip_is_lossless(name):
    ids = np.array(BLOCKS[name], np.uint32)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


@pytest.mark.parametrize(
    ("distinct", "digest"),
    [
        (8_192, "eacf1aed850e0430"),
        (8_193, "e879673fbedc4ecb"),
        (70_000, "6b5d665e351d664b"),
    ],
)
def test_encoded_payload_is_backward_compatible(distinct, digest):
    numbers = np.arange(100_000)
    ids = np.concatenate([numbers % distinct, numbers**2 // 977 % 53]).astype(np.uint32)
    block = encode_block(ids)
    assert hashlib.sha256(block[-20_004:-4]).hexdigest().startswith(digest)
    assert np.array_equal(decode_block(block), ids)


def test_each_context_order_improves_compression():
    first, second = RNG.integers(0, 64, (2, 100_000))
    assert bits_per_id(first) < 6.3
    assert bits_per_id(np.column_stack([first, first + 64]).ravel()) < 4.2
    assert (
        bits_per_id(
            np.column_stack([first, second + 64, (first ^ second) + 128]).ravel()
        )
        < 6
    )


def test_detects_truncated_or_corrupted_block():
    block = encode_block(np.arange(200, dtype=np.uint32))
    # Deliberately corrupt the block at each offset by truncating it or flipping a bit.
    for pos in range(len(block)):
        for corrupted in (
            block[:pos],
            block[:pos] + bytes([block[pos] ^ 1]) + block[pos + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


@pytest.mark.parametrize(
    ("name", "is_wordwise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_cached_word_ids_match_reference_tokenizer(name, is_wordwise, monkeypatch):
    monkeypatch.setattr("table_publish.llm.tokenizing._MAX_WORDS", 500)
    monkeypatch.setattr("table_publish.llm.tokenizing._MAX_WORDS_AT_ONCE", 300)
    rng = random.Random(3)
    fragments = [*"aJs.,!:'|1 \n\t\x0b\xa0\x1c\x85\0\u030c\u0301İΣß漢\U0001f600"]
    fragments += ["  ", "the", "'ll", "<|endoftext|>", "x" * 11]
    encoder = TextEncoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    assert encoder.is_wordwise == is_wordwise
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for extra in ([], ["\x01"], ["<|ENDOFTEXT|>"], [" "] * 20, [*"abcé "] * 20):
        texts = [
            "".join(rng.choices(fragments + extra, k=rng.randrange(40)))
            for _ in range(400)
        ]
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


def test_simple_words_skip_full_tokenizer_pipeline():
    encoder = TextEncoder(Path(tokenizer_file()).read_text(encoding="utf-8"))
    spy = encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    text = generate_text(1, 2_000) + " Größe, Слово it's 日本"
    ids, _ = encoder.encode(pa.array([text]))
    inputs = [
        text for call in spy.encode_batch_fast.call_args_list for text in call.args[0]
    ]
    assert sorted(inputs) == ["it's", "日本"]
    assert ids.tolist() == spy.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("steps", "added"),
    [
        ({}, []),
        ({}, ["olou"]),
        ({"normalizer": None}, []),
        ({"normalizer": normalizers.NFC()}, []),
        ({"normalizer": normalizers.Replace("colour", "color")}, []),
        ({"pre_tokenizer": pre_tokenizers.WhitespaceSplit()}, []),
    ],
)
def test_unicode_text_matches_reference_tokenizer_across_pipeline_configs(steps, added):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rng = random.Random(4)
    tokenizer.add_tokens(added)
    for name, step in steps.items():
        setattr(tokenizer, name, step)
    chars = list(map(chr, range(0x600)))
    texts = [
        f"{char} a{char} {char}A {char.join(rng.choices(chars, k=3))}" for char in chars
    ]
    texts += ["colourful Colours", "ΟΔΟΣ", "x" * 5_000]
    ids, bounds = TextEncoder(tokenizer.to_str()).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


def test_token_files_contain_all_rows_sorted_by_doc_id(spark, tmp_path):
    rows = (
        make_document_rows([generate_text(n, n) for n in range(120)]) + EDGE_CASE_ROWS
    )
    output_dir = str(tmp_path / "tokens")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            create_corpus_df(spark, rows),
            output_dir,
            tokenizer_file(),
            end_id=1,
            block_ids=1_500,
        )
    blocks_df = spark.read.parquet(output_dir)
    assert blocks_df.count() > blocks_df.select("shard").distinct().count() > 1

    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    expected_doc_ids = sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.doc_id for row in actual] == expected_doc_ids
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert all(row[2:4] == (len(row.ids) / 4, zlib.crc32(row.ids)) for row in actual)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert bag(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == bag(
        (n, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for n, text, _ in rows
    )
    with pytest.raises(AnalysisException, match="exists"):
        write_token_files(
            create_corpus_df(spark, rows), output_dir, tokenizer_file(), end_id=1
        )
