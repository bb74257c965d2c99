"""Sanitise personal data, and the terms that give it away, in SQL functions alone.

Patterns find the protected entities. Hiding only those is not enough where a name or a street
nearly always stands beside one. So the whole corpus is counted: a term discloses the share

    PMI(entity; term) / IC(entity) = 1 - log p(entity | term) / log p(entity)

of an entity's information (Sánchez and Batet, 2016). Here p(entity) is the share of all uses of
terms that lie near a mention of it, and p(entity | term) that share among the uses of this term.
A term that discloses too much is generalised to its first letters, wherever it occurs. If those
still disclose too much, it is removed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from table_publish.llm.documents import row_key, text_or_empty
from table_publish.llm.spans import (
    preceding_max_ends,
    extract_gaps,
    evaluate_once,
    matches,
    replace_spans,
)
from table_publish.operators.skew import lookup, sparse_lookup, with_may_match
from table_publish.storage import checkpoint

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}]+"
_BROADCAST_BYTES = 32 * 2**20


@dataclass(frozen=True)
class EntityType:
    """A kind of protected entity. Matches that are not valid are dropped, and not tried again.

    `identity` maps the spellings of one entity to one value. A text that lacks `cue` is skipped.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    identity: Callable[[Column], Column] = F.lower
    cue: str = ""

    def mentions(self, text: Column) -> Column:
        def labelled(match: Column) -> Column:
            entity = F.xxhash64(F.lit(self.name), self.identity(match["value"]))
            return _build_span(
                match, self.name, F.lit(f"[{self.name.upper()}]"), entity
            )

        valid = F.filter(
            matches(text, self.pattern), lambda match: self.is_valid(match["value"])
        )
        is_present = text.contains(self.cue) & text.rlike(self.pattern)
        return F.when(is_present, F.transform(valid, labelled)).otherwise(F.array())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    at_most_255 = "^0*+(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)$"
    return F.forall(F.split(value, r"\."), lambda part: part.rlike(at_most_255))


def _is_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    values = F.transform(F.split(F.reverse(_digits(value)), ""), luhn_value)
    checksum = F.aggregate(values, F.lit(0), lambda total, more: total + more)
    return F.length(_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


# Look-behinds and possessive repeats change no match here. They keep a long run of letters or
# digits from taking quadratic time or overflowing the stack.
_MAILBOX = "[A-Za-z0-9._%+-]"
_HOST = "[A-Za-z0-9-]"
BASE_ENTITY_TYPES = (
    EntityType(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_HOST}++(?:\.{_HOST}++)++",
        cue="@",
    ),
    EntityType("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    EntityType("card", r"[0-9](?:[\x20-]?+[0-9])++", _is_card_number, _digits),
    EntityType(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, _digits, cue="+"
    ),
)


def entity_type_from_phrases(name: str, phrases: Sequence[str]) -> EntityType:
    """Protect some phrases, such as names or diagnoses, as whole words in any case."""
    choices = "|".join(
        map(re.escape, sorted(filter(None, phrases), key=len, reverse=True))
    )
    return EntityType(
        name, rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{choices or '(?!)'})(?![\p{{L}}\p{{N}}])"
    )


@dataclass(frozen=True)
class RedactionPolicy:
    """What is protected, and how much a term may disclose of it.

    A term is a run of letters, in any case. It is near a mention if it is among the `reach` terms
    on either side, short of the next mention. That must be so at `min_meetings` mentions, in one
    document or in several, before it counts, since one meeting is no evidence. Generalising keeps
    `stem_letters` letters.
    """

    kinds: Sequence[EntityType] = BASE_ENTITY_TYPES
    max_disclosure: float = 0.95
    reach: int = 8
    min_meetings: int = 2
    stem_letters: int = 3

    def mentions(self, text: Column) -> Column:
        return F.sort_array(F.concat(*(kind.mentions(text) for kind in self.kinds)))

    def stem(self, term: Column) -> Column:
        return F.concat(F.substring(term, 1, self.stem_letters), F.lit("*"))


def sanitise(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Report `doc_id`, its `spans` and its `sanitised_text`.

    The spans are sorted by `start`, and have an `end`, a `kind` and a `replacement`. Each kind is
    searched for by itself, so mentions may overlap. A term within a mention gets no span of its
    own. A text without spans is returned as it is. Repeated rows count as one document.
    """
    texts = documents.select(row_key().alias("key"), text_or_empty().alias("text"))
    revealing = checkpoint(find_revealing_terms(documents, policy).drop("disclosure"))
    if (
        revealing.agg(F.sum(F.octet_length("term") + 64)).first()[0] or 0
    ) <= _BROADCAST_BYTES:
        revealing = F.broadcast(revealing)
    used = lookup(
        _explode_terms(texts, F.array_distinct(_extract_words(F.col("text")))),
        revealing,
        ["term"],
    )
    rules = F.map_from_entries(F.collect_set(F.struct("term", "replacement"))).alias(
        "rules"
    )
    ruled = sparse_lookup(texts, checkpoint(used.groupBy("key").agg(rules)), ["key"])

    text = F.col("text")
    spans = _add_term_spans(text, policy.mentions(text), F.col("rules"))
    found = ruled.select("key.doc_id", "text", spans.alias("spans"))
    return found.select(
        "doc_id", "spans", replace_spans(text, F.col("spans")).alias("sanitised_text")
    )


def find_revealing_terms(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Report each `term` that discloses too much, its greatest `disclosure` and `replacement`."""
    texts = documents.select(row_key().alias("key"), text_or_empty().alias("text"))
    term = F.col("term")
    stem = policy.stem(F.col("term"))
    forms = F.when(term.endswith("*"), F.array(term)).otherwise(F.array(term, stem))
    forms = F.explode(forms).alias("form")

    near = checkpoint(_find_context_terms(texts, policy))
    entity_uses = near.groupBy("entity").agg(F.count("*").alias("near_entity"))
    meetings = F.count_distinct("key", "mention").alias("meetings")
    together = near.select("entity", "key", "mention", forms).groupBy("entity", "form")
    together = together.agg(F.count("*").alias("both"), meetings)
    evident = checkpoint(together.filter(F.col("meetings") >= policy.min_meetings))

    # Only an evident term needs a count of its own. Any other is counted as its stem.
    used = _explode_terms(texts, _extract_words(F.col("text")))
    used = with_may_match(used, evident.select(F.col("form").alias("term")), ["term"])
    counted_as = F.when(F.col("_may_match"), term).otherwise(stem).alias("term")
    term_uses = checkpoint(used.groupBy(counted_as).count())
    form_uses = (
        term_uses.select(forms, "count")
        .groupBy("form")
        .agg(F.sum("count").alias("uses"))
    )
    all_uses = term_uses.select(F.sum("count")).scalar()
    counted = lookup(lookup(evident, entity_uses, ["entity"]), form_uses, ["form"])

    information = -F.log(F.least(F.col("near_entity") / all_uses, F.lit(1.0)))
    left_unknown = -F.log(F.least(F.col("both") / F.col("uses"), F.lit(1.0)))
    rated = counted.withColumn(
        "disclosure", 1 - F.try_divide(left_unknown, information)
    )
    excessive = rated.filter(F.col("disclosure") > policy.max_disclosure).groupBy(
        "form"
    )
    excessive = checkpoint(excessive.agg(F.max("disclosure").alias("disclosure")))

    is_stem = F.col("form").endswith("*")
    terms = excessive.filter(~is_stem).withColumn("stem", policy.stem(F.col("form")))
    unsafe = excessive.filter(is_stem).select(
        F.col("form").alias("stem"), is_stem.alias("unsafe")
    )
    can_generalise = F.isnull("unsafe") & (F.length("form") > policy.stem_letters)
    replacement = (
        F.when(can_generalise, F.col("stem"))
        .otherwise(REDACTION_PLACEHOLDER)
        .alias("replacement")
    )
    judged = lookup(terms, unsafe, ["stem"], "left")
    return judged.select(F.col("form").alias("term"), "disclosure", replacement)


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0)


def _explode_terms(rows: DataFrame, words: Column) -> DataFrame:
    return rows.withColumn("term", F.explode(words)).withColumn("term", F.lower("term"))


def _find_context_terms(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """List `key`, `entity` and `term` for each use of a term near a numbered `mention`."""
    text = F.col("text")

    def around(mentions: Column, between: Column) -> Column:
        def context(mention: Column, at: Column) -> Column:
            sides = F.reverse(between[at]), between[at + 1]
            words = F.concat(*(F.slice(side, 1, policy.reach) for side in sides))
            entity = mention["entity"].alias("entity")
            return F.struct(entity, at.alias("mention"), words.alias("words"))

        return F.transform(mentions, context)

    def contexts(mentions: Column) -> Column:
        between = F.transform(extract_gaps(text, mentions), _extract_words)
        return F.when(
            F.size(mentions) > 0,
            evaluate_once(between, lambda words: around(mentions, words)),
        )

    found = texts.select(
        "key", F.inline(evaluate_once(policy.mentions(text), contexts))
    )
    return _explode_terms(found, F.col("words")).drop("words")


def _add_term_spans(text: Column, mentions: Column, rules: Column) -> Column:
    """Add to `mentions` a span for each term outside them for which `rules` has a replacement."""

    def as_span(match: Column) -> Column:
        return _build_span(
            match, TERM_KIND, rules[F.lower(match["value"])], F.lit(None).cast("long")
        )

    def uncovered(spans: Column) -> Column:
        def keep(span: Column, covered: Column) -> Column:
            is_needed = span["entity"].isNotNull() | (span["end"] > covered)
            return F.when(is_needed, span.dropFields("longest_first", "entity"))

        return F.array_compact(F.zip_with(spans, preceding_max_ends(spans), keep))

    terms = F.transform(matches(text, _TERM_PATTERN), as_span)
    ruled = F.filter(terms, lambda span: span["replacement"].isNotNull())
    added = F.when(rules.isNotNull(), ruled).otherwise(F.array())
    return evaluate_once(F.sort_array(F.concat(mentions, added)), uncovered)


def _build_span(
    match: Column, kind: str, replacement: Column, entity: Column
) -> Column:
    """Lay out a span so that it sorts after every mention that covers it."""
    return F.struct(
        match["start"].alias("start"),
        (F.lit(int(kind == TERM_KIND)) - match["end"].cast("long") * 2).alias(
            "longest_first"
        ),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        replacement.alias("replacement"),
        entity.alias("entity"),
    )
