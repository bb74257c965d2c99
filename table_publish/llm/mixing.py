"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), in SQL functions alone.

A source whose target is 2.3 times its size gives two certain copies of each document. The other
0.3 is a sample of a fixed size, counted in words: documents are ranked by random odds divided by
their inclusion odds, and taken in that order until the target is met.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from table_publish.llm.documents import (
    WORD_PATTERN,
    row_key,
    hash_to_uniform,
    text_or_empty,
)
from table_publish.operators.skew import lookup, with_preceding
from table_publish.storage import checkpoint

# Adds a `weight` to a DataFrame that has one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Weigh the sources by name. The others weigh 0, and give nothing to the mix."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), value)
        for name, value in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0)))


def round_robin_weights(cycle: Sequence[float]) -> WeightFunction:
    """Deal the weights of `cycle` to the sources in code point order, the null source last."""

    def weigh(sources: DataFrame) -> DataFrame:
        marked = sources.withColumns({"unnamed": F.isnull("source"), "one": F.lit(1)})
        ranked = with_preceding(marked, [], ["unnamed", "source"], sums={"rank": "one"})
        weight = F.lit([float(value) for value in cycle])[F.col("rank") % len(cycle)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return weigh


def plan_mix(
    documents: DataFrame,
    weights: WeightFunction,
    total_share: float = 1.0,
    max_copies: int = 3,
    preference: Callable[[Column], Column] = F.log1p,
    seed: int = 0,
) -> DataFrame:
    """Report `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and `taken`.

    Sizes are in words. The sources share `total_share` of all words by weight. No target exceeds
    `max_copies` times its source's size; the excess goes to the others, again by weight. The words
    `taken` from a source miss its target by at most half a document.

    A document's inclusion odds are in proportion to the `preference` for its size, which must be
    positive. By default whole texts are mildly preferred to fragments.

    Null is a source like any other. A document without words is never taken. Repeated rows draw
    the same odds, and each gets its own copies. The result depends on `seed`, but not on the order
    or the partitioning of the rows.
    """
    plan = _build_mix_plan(
        documents, weights, total_share, max_copies, preference, seed
    )
    return plan.select(
        "key.doc_id",
        "group.source",
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mix_sources(
    documents: DataFrame,
    weights: WeightFunction,
    total_share: float = 1.0,
    max_copies: int = 3,
    preference: Callable[[Column], Column] = F.log1p,
    seed: int = 0,
) -> DataFrame:
    """Return each row as many times as `plan_mix` takes it, with its `doc_id` unchanged.

    Of rows that agree in id, text and source, one stands for all.
    """
    plan = _build_mix_plan(
        documents, weights, total_share, max_copies, preference, seed
    )
    taken = plan.filter("copies > 0").select("group", "key", "copies")
    rows = documents.select(
        _null_safe_source_key(), row_key().alias("key"), F.struct("*").alias("row")
    )
    chosen = taken.join(rows.dropDuplicates(["group", "key"]), ["group", "key"])
    return chosen.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def compute_source_targets(
    sources: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Add its `target` to each `source`, given its `source_size` and `weight`.

    As the words per unit of weight rise, sources fill up in the order of cap over weight. Assuming
    that exactly the first k are full gives a level that is too low for all but the right k. So the
    greatest of these levels is where repeated resharing ends.
    """
    capped = sources.withColumn("cap", F.col("source_size") * max_copies)
    wanted = capped.select(F.sum("source_size") * total_share).scalar()
    weighted = capped.filter("weight > 0").withColumn(
        "full_at", F.col("cap") / F.col("weight")
    )
    all_weight = weighted.select(F.sum("weight")).scalar()
    sums = {"full_words": "cap", "full_weight": "weight"}
    steps = with_preceding(weighted, [], ["full_at", "source"], sums)
    levels = F.try_divide(
        wanted - F.col("full_words"), all_weight - F.col("full_weight")
    )
    level = steps.select(levels.alias("level")).select(F.max("level")).scalar()
    share = F.when(F.col("weight") > 0, level * F.col("weight")).otherwise(0.0)
    return capped.withColumn(
        "target", F.least(F.col("cap").cast("double"), share)
    ).drop("cap")


def _build_mix_plan(
    documents: DataFrame,
    weights: WeightFunction,
    total_share: float,
    max_copies: int,
    preference: Callable[[Column], Column],
    seed: int,
) -> DataFrame:
    if total_share < 0 or max_copies < 1:
        raise ValueError("total_share must be at least 0, and max_copies at least 1")
    words = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    sized = checkpoint(
        documents.select(
            _null_safe_source_key(), row_key().alias("key"), words.alias("size")
        )
    )
    size = F.col("size")
    liking = F.when(size > 0, preference(size))

    sources = sized.groupBy("group").agg(
        F.sum(size).alias("source_size"), F.max(liking).alias("greatest_liking")
    )
    weighted = weights(checkpoint(sources.withColumn("source", F.col("group.source"))))
    targets = checkpoint(
        compute_source_targets(checkpoint(weighted), total_share, max_copies)
    )

    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    certain = F.floor(rate)
    chance = rate - F.floor(rate)
    inclusion_odds = chance / (1 - chance) * liking / F.col("greatest_liking")
    draw = hash_to_uniform(F.lit(seed), "key")
    rank = F.try_divide(draw / (1 - draw), inclusion_odds)
    ranked = lookup(sized, targets, ["group"]).select(
        *sized.columns, "source_size", "target", rank.alias("rank")
    )
    # The row number only parts repeated rows, which are alike in all else.
    numbered = checkpoint(ranked.withColumn("number", F.monotonically_increasing_id()))
    queued = with_preceding(
        numbered, ["group"], ["rank", "key", "number"], {"ahead": "size"}
    )
    drawn = F.col("ahead") + size / 2 < F.col("target") - certain * F.col("source_size")
    copies = F.when(size > 0, certain + drawn.cast("int")).otherwise(0)
    return queued.withColumn("copies", copies.cast("int"))


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct, where joins take null as equal to null."""
    return F.struct("source").alias("group")
