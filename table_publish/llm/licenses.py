"""Detect licenses by the digest of their canonical form, using only Spark SQL functions.

Canonicalization follows the SPDX matching guidelines. It ignores only case, whitespace,
punctuation, comment markers, list numbers, copyright lines and spelling variants, so a match means
that the terms are identical to those of a known license.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from table_publish.functions.names import literal
from table_publish.llm.documents import row_key, text_or_empty
from table_publish.llm.known_licenses import iter_license_variants
from table_publish.llm.spans import evaluate_once
from table_publish.operators.skew import lookup

# Equivalent spellings in license texts, replaced as substrings.
_SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START = r"(?md)^[^\p{L}\p{N}\n©(]*+"

# Line wrapping can make license prose start a line with "copyright" followed by one of these words.
_COPYRIGHT_PROSE_WORDS = "and|holder|interest|law|licen|notice|or|owner|statement"
_COPYRIGHT_LINE = (
    rf"(?:copyright\b(?!\W*+$|\h++(?:{_COPYRIGHT_PROSE_WORDS})(?:s|[cs]es?)?\b)|©|\(c\)\h*+\d)[^\n]*+"
    r"(?:\n[^\p{L}\p{N}]*+all rights reserved)?"
)
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-h]|i{1,3}|iv)[.)]\h"
_IGNORED_CHARACTERS = r"[^\p{L}\p{N}\n]+"


def scan_licenses(documents: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Return `doc_id`, `licenses`, `is_whole_text` and `canonical_sha256` for each document.

    A license must match the entire text (`is_whole_text`), a line, a paragraph or a span of
    paragraphs. Spans nested in a longer license, such as the sample header in the GPL, are ignored.
    License IDs are sorted, and a document without matches gets an empty array. The `licenses`
    argument has one (`license_id`, `text`) row per variant and defaults to the common licenses.
    Variants that are null or have no alphanumeric characters never match.
    """
    if licenses is None:
        licenses = common_licenses(documents.sparkSession)
        known_digests = F.broadcast(license_digests(licenses))
    else:
        known_digests = license_digests(licenses)

    # Salt the key with the partition ID so heavily duplicated rows don't all land in one task.
    key = row_key().withField("partition", F.spark_partition_id())
    canonical = documents.select(
        key.alias("key"), canonicalize_lines(text_or_empty()).alias("lines")
    )
    candidates = F.posexplode(
        _extract_candidates(F.col("lines"), _get_lengths_by_prefix(licenses))
    )
    digests = canonical.select("key", candidates.alias("place", "unit")).select(
        "key",
        (F.col("place") == 0).alias("is_whole"),
        "unit.run",
        _digest(F.col("unit.form")),
    )

    is_whole = F.col("is_whole")
    is_match = F.col("license_ids").isNotNull()
    joined = lookup(digests, known_digests, ["digest"], "left").filter(
        is_whole | is_match
    )
    by_document = joined.groupBy("key").agg(
        F.collect_set(F.when(is_match, F.struct("run", "license_ids"))).alias(
            "matches"
        ),
        F.bool_or(is_whole & is_match).alias("is_whole_text"),
        F.max(F.when(is_whole, F.col("digest"))).alias("canonical_sha256"),
        F.count_if(is_whole).alias("repeats"),
    )
    return by_document.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "repeats"))
    ).select(
        "key.doc_id",
        F.sort_array(F.array_distinct(_outermost_ids(F.col("matches")))).alias(
            "licenses"
        ),
        "is_whole_text",
        "canonical_sha256",
    )


def common_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in license variants as `license_id` and `text`."""
    rows = ", ".join(
        f"({literal(name)}, {literal(text)})" for name, text in iter_license_variants()
    )
    return spark.sql(f"SELECT * FROM VALUES {rows} AS wordings (license_id, text)")


def license_digests(licenses: DataFrame) -> DataFrame:
    """Return one row per canonical `digest`, with the `license_ids` that share it."""
    canonical = licenses.select(
        "license_id", canonicalize_lines(text_or_empty()).alias("lines")
    )
    by_digest = canonical.filter(F.col("lines").rlike(r"[^\n]")).groupBy(
        _digest(F.col("lines"))
    )
    return by_digest.agg(F.collect_set("license_id").alias("license_ids"))


def canonicalize_lines(text: Column) -> Column:
    """Convert text to its canonical form, preserving line breaks."""
    canonical = F.regexp_replace(
        F.lower(text), f"{_LINE_START}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})", ""
    )
    for variant, standard in _SPELLING_VARIANTS.items():
        canonical = F.replace(canonical, F.lit(variant), F.lit(standard))
    return F.regexp_replace(canonical, _IGNORED_CHARACTERS, "")


def _get_lengths_by_prefix(licenses: DataFrame) -> dict[str, list[int]]:
    """Group canonical license lengths by prefix. The shortest variant sets the prefix length."""
    canonical = licenses.select(
        F.replace(canonicalize_lines(text_or_empty()), F.lit("\n")).alias("form")
    )
    canonical = canonical.filter(F.col("form") != "")
    prefix_len = canonical.agg(F.min(F.length("form"))).first()[0] or 0
    by_prefix = canonical.groupBy(F.substring("form", 1, prefix_len))
    return dict(by_prefix.agg(F.collect_set(F.length("form"))).collect())


def _extract_candidates(
    lines: Column, lengths_by_prefix: dict[str, list[int]]
) -> Column:
    """Return (`form`, `run`) candidates, full text first. Only paragraph spans have a `run`."""

    def build_candidates(paragraphs: Column) -> Column:
        parts = F.array_prepend(
            F.array_distinct(F.concat(F.split(lines, "\n"), paragraphs)), lines
        )
        part_candidates = F.transform(
            parts, lambda part: _build_candidate(part, F.lit(None))
        )
        return F.concat(
            part_candidates, _find_paragraph_spans(paragraphs, lengths_by_prefix)
        )

    paragraphs = F.transform(
        F.split(lines, "\n\n"), lambda part: F.replace(part, F.lit("\n"))
    )
    return evaluate_once(F.array_remove(paragraphs, ""), build_candidates)


def _find_paragraph_spans(
    paragraphs: Column, lengths_by_prefix: dict[str, list[int]]
) -> Column:
    """Find multi-paragraph spans with the same prefix and length as a license variant."""
    prefix_len = max(map(len, lengths_by_prefix), default=0)
    length_map = F.from_json(
        F.lit(json.dumps(lengths_by_prefix)), "map<string, array<int>>"
    )

    def find_spans_at(paragraph: Column, idx: Column) -> Column:
        def join_paragraphs(count: Column) -> Column:
            return F.array_join(F.slice(paragraphs, idx + 1, count), "")

        def build_span(count: Column) -> Column:
            return _build_candidate(
                join_paragraphs(count),
                F.struct(idx.alias("start"), (idx + count).alias("end")),
            )

        def match_lengths(lengths: Column) -> Column:
            counts = _find_matching_prefix_counts(
                F.slice(paragraphs, idx + 1, F.array_max(lengths)), lengths
            )
            spans = F.transform(F.array_remove(counts, 1), build_span)
            return F.when(lengths.isNotNull(), spans).otherwise(F.array())

        head = F.when(F.length(paragraph) >= prefix_len, paragraph).otherwise(
            join_paragraphs(F.lit(prefix_len))
        )
        return evaluate_once(
            F.try_element_at(length_map, F.substring(head, 1, prefix_len)),
            match_lengths,
        )

    return F.flatten(F.transform(paragraphs, find_spans_at))


def _find_matching_prefix_counts(parts: Column, lengths: Column) -> Column:
    """Return every n for which the total length of the first n `parts` is in `lengths`."""

    def build_state(count: Column, length: Column, matches: Column) -> Column:
        return F.struct(
            count.alias("count"), length.alias("length"), matches.alias("found")
        )

    def merge(acc: Column, part: Column) -> Column:
        count = acc["count"] + 1
        length = acc["length"] + F.length(part)
        matches = F.when(
            F.array_contains(lengths, length), F.concat(acc["found"], F.array(count))
        )
        return build_state(count, length, matches.otherwise(acc["found"]))

    return F.aggregate(
        parts, build_state(F.lit(0), F.lit(0), F.array().cast("array<int>")), merge
    )["found"]


def _build_candidate(text: Column, span: Column) -> Column:
    return F.struct(
        text.alias("form"), span.cast("struct<start: int, end: int>").alias("run")
    )


def _outermost_ids(matches: Column) -> Column:
    """Return the license IDs of all matches, excluding spans nested in another span."""

    def is_outermost(match: Column) -> Column:
        def contains_match(other: Column) -> Column:
            inner, outer = match["run"], other["run"]
            is_contained = (outer["start"] <= inner["start"]) & (
                inner["end"] <= outer["end"]
            )
            return F.coalesce(is_contained & (outer != inner), F.lit(False))

        return ~F.exists(matches, contains_match)

    return F.flatten(F.filter(matches, is_outermost)["license_ids"])


def _digest(lines: Column) -> Column:
    return F.sha2(F.replace(lines, F.lit("\n")), 256).alias("digest")
