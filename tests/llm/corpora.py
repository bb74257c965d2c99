"""Small test corpora. All text, including any personal data, is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SCHEMA = "doc_id bigint, text string, source string"

_LOWER_CASE = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words((text or "").translate(_LOWER_CASE))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(map(str, word_ids)).translate(
        str.maketrans("0123456789", "aeiotnsrlé")
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace randomly chosen words with unique tokens."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), num_replacements):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-5, None, None),
    (-4, "", "a"),
    (-3, " \t\r\n\x0b\x0c", "a"),
    (-2, "One", ""),
    (-1, "nul\0in\xa0one word \U0001f600 İß", "b"),
    (2**63 - 1, "x" * 100_000 + " " + "7" * 50_000, "b"),
    (None, generate_text(901, 40), "a"),
    (9_001, generate_text(902, 40), "a"),
    (9_001, generate_text(902, 40), "a"),
    (9_001, generate_text(903, 40), None),
    (9_002, "again " * 300, "b"),
    (9_003, generate_text(904, 150_000), "c"),
]


def make_document_rows(texts: list[str | None]) -> list[tuple]:
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)]


def create_corpus_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_df(spark, rows, SCHEMA).repartition(num_partitions)


def with_clashing_columns(documents_df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    names = "key row size group node score rank copies term count shard start position a.b".split()
    return documents_df.select(
        "*", *(F.create_map(F.lit(1), F.lit(2)).alias(name) for name in names)
    )
