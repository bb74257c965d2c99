"""Group near-duplicate documents using MinHash LSH with tensored banding.

Standard banding computes k minhashes for each of L tables. Here each document gets m half keys of
k/2 minhashes, and every pair of half keys forms a table key (Andoni and Indyk, 2006). For example,
20 half keys of 4 minhashes yield 190 tables of 8. Shingle sets that share a bucket are candidates,
and are linked only after an exact comparison of the full sets.

Candidate pairs are never shuffled, and no pair that could merge two groups is skipped:

1. Identical shingle sets are deduplicated into one node.
2. Heavily overlapping buckets are merged into a cell, so each text is shuffled roughly once.
3. A task reads a cell's texts, verifies its candidates, and emits one edge per node.
4. A cell too large for one task is split into parts, with its most central node replicated to each.
   Nodes left outside its largest group are pruned if they provably share too few shingles with
   other groups. Only the rest are compared across parts, one pair of parts per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from table_publish.llm.components import connected_components, relabel
from table_publish.llm.documents import (
    iter_chunks_by_key,
    pack_keyed_rows,
    map_texts,
    row_key,
    hash_to_uniform,
    text_or_empty,
)
from table_publish.llm.words import (
    Words,
    to_list_array,
    counts_to_bounds,
    distinct,
    concat_ranges,
    reduce_segments,
    matrix_to_list_array,
    run_bounds,
    mix64,
    shingle_hashes,
)
from table_publish.operators.skew import lookup
from table_publish.storage import checkpoint

Counts = TypeVar("Counts", Column, np.ndarray)

# Fixed per-node overhead added to its shingle count, and the minimum nodes that justify a part.
_NODE_WEIGHT = 100
_MIN_NODES = 32
_SKETCH_SCHEMA = "struct<size: bigint, digest: binary, halves: array<bigint>>"


@dataclass(frozen=True)
class LshConfig:
    """LSH settings for linking documents whose Jaccard similarity is at least `threshold`.

    A shingle set holds the distinct n-grams of `shingle_words` words, after ASCII lowercasing. A
    shorter text yields a single shingle. The number of half keys, each of `half_rows` minhashes, is
    chosen so that a pair exactly at the threshold shares no bucket with probability at most
    `miss_rate`.

    `part_shingles` limits the data held by one task and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    half_rows: int = 4
    miss_rate: float = 1e-5
    part_shingles: int = 2**19

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1)")

    @property
    def halves(self) -> int:
        match_prob = self.threshold**self.half_rows
        miss_probs = (
            (m, (1 - match_prob) ** (m - 1) * (1 + (m - 1) * match_prob))
            for m in count(2)
        )
        return next(m for m, miss_prob in miss_probs if miss_prob <= self.miss_rate)

    def is_enough(self, overlap: Counts, size: Counts, other_size: Counts) -> Counts:
        """Check whether `overlap` shared shingles meet the Jaccard threshold, in integer arithmetic."""
        threshold_ppm = round(self.threshold * 10**6)
        return overlap * (10**6 + threshold_ppm) >= (size + other_size) * threshold_ppm

    def shingle_set(self, text: Column) -> Column:
        """Return the 64-bit hashes of a text's distinct shingles."""

        def hash_shingles(texts: pa.Array) -> pa.Array:
            hashes, bounds = self._sets(texts)
            return to_list_array(hashes.view(np.int64), bounds)

        return map_texts(hash_shingles, "array<bigint>", text)

    def sketch(self, text: Column) -> Column:
        """Return the `size`, 128-bit `digest` and half keys (`halves`) of a text's shingle set."""
        return map_texts(self._sketches, _SKETCH_SCHEMA, text)

    def link_tiles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges between groups in each tile, from `group` and `text` rows sorted by `tile`."""
        for chunk in iter_chunks_by_key(batches, "tile"):
            hashes, bounds = self._sets(chunk["text"])
            halves = self._halves(hashes, bounds)
            old_groups = chunk["group"].to_numpy()
            new_groups = old_groups.copy()
            for start, stop in pairwise(run_bounds(chunk["tile"].to_numpy())):
                tile_sets = (
                    hashes[bounds[start] : bounds[stop]],
                    bounds[start : stop + 1] - bounds[start],
                )
                self._merge_groups(
                    new_groups[start:stop], halves[:, start:stop], *tile_sets
                )
            yield pa.record_batch({"a": old_groups, "b": new_groups}).filter(
                old_groups != new_groups
            )

    def _merge_groups(
        self,
        groups: np.ndarray,
        halves: np.ndarray,
        hashes: np.ndarray,
        bounds: np.ndarray,
    ) -> None:
        """Merge `groups` in place, verifying each set against later LSH candidates in other groups."""
        _, shingle_ids, doc_freqs = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        sizes = np.diff(bounds)
        max_overlaps = reduce_segments(np.add, doc_freqs[shingle_ids] > 1, bounds)
        last_seen_in = np.full(len(doc_freqs), -1, np.int32)
        for i in np.flatnonzero(self.is_enough(max_overlaps, sizes, max_overlaps)[:-1]):
            may_link = self.is_enough(
                np.minimum(max_overlaps, max_overlaps[i]), sizes, sizes[i]
            )
            candidates = i + np.flatnonzero((may_link & (groups != groups[i]))[i:])
            candidates = candidates[
                (halves[:, candidates] == halves[:, [i]]).sum(axis=0) >= 2
            ]
            if len(candidates):
                last_seen_in[shingle_ids[bounds[i] : bounds[i + 1]]] = i
                is_shared = (
                    last_seen_in[
                        shingle_ids[
                            concat_ranges(bounds[candidates], sizes[candidates])
                        ]
                    ]
                    == i
                )
                overlaps = reduce_segments(
                    np.add, is_shared, counts_to_bounds(sizes[candidates])
                )
                linked = candidates[
                    self.is_enough(overlaps, sizes[candidates], sizes[i])
                ]
                groups[np.isin(groups, groups[linked])] = groups[i]

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        hashes, _, bounds = distinct(
            *shingle_hashes(words.hashes(), words.bounds, self.shingle_words)
        )
        return hashes, bounds

    def _halves(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute the half keys, one column per shingle set."""
        seeds = mix64(np.arange(1, self.halves * self.half_rows + 1, dtype=np.uint64))
        hashes32 = hashes.astype(np.uint32)
        permuted = np.empty_like(hashes32)
        minhashes = np.empty((len(seeds), len(bounds) - 1), np.uint64)
        for row, multiplier in zip(minhashes, seeds.astype(np.uint32) | 1):
            row[:] = reduce_segments(
                np.minimum, np.multiply(hashes32, multiplier, permuted), bounds
            )
        return sum(np.split(mix64(minhashes + seeds[:, None]), self.half_rows)).view(
            np.int64
        )

    def _sketches(self, texts: pa.Array) -> pa.Array:
        hashes, bounds = self._sets(texts)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(bounds)
        ]
        fields = {
            "size": np.diff(bounds),
            "digest": pa.array(digests, pa.binary()),
            "halves": matrix_to_list_array(self._halves(hashes, bounds).T),
        }
        return pa.record_batch(fields).to_struct_array()


def group_near_duplicates(
    documents: DataFrame, banding: LshConfig = LshConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the minimum id in the connected component, and that document is `kept`. A text
    without words is never linked. Null ids sort last. Ties on the minimum id are broken by the
    text, and exact duplicate rows all get the same result.
    """
    return _assign_representatives(documents, banding).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("key") == F.col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, banding: LshConfig = LshConfig()
) -> DataFrame:
    """Keep one row per group found by `group_near_duplicates`, also dropping exact duplicates."""
    representatives = (
        _assign_representatives(documents, banding).filter("key = keeper").select("key")
    )
    return (
        pack_keyed_rows(documents)
        .dropDuplicates(["key"])
        .join(representatives, "key", "semi")
        .select("row.*")
    )


def _assign_representatives(documents: DataFrame, banding: LshConfig) -> DataFrame:
    """Return each row's `key`, shingle set `size` and group representative's key (`keeper`)."""
    texts = documents.select(row_key().alias("key"), text_or_empty().alias("text"))
    sketches = texts.select("key", banding.sketch(F.col("text")).alias("sketch"))
    sketches = checkpoint(sketches.select("key", "sketch.*"))

    min_key = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))
    nodes = sketches.filter("size > 0").groupBy("digest", "size")
    nodes = nodes.agg(min_key.alias("key"), F.first("halves").alias("halves"))
    nodes = checkpoint(nodes.withColumn("node", F.monotonically_increasing_id()))

    grouped = nodes.select("digest", "key", F.col("node").alias("group"))
    grouped = checkpoint(
        relabel(grouped, "group", _label_components(nodes, texts, banding))
    )
    representatives = lookup(
        grouped, grouped.groupBy("group").agg(min_key.alias("keeper")), ["group"]
    )
    joined = lookup(
        sketches, representatives.select("digest", "keeper"), ["digest"], "left"
    )
    return joined.select("key", "size", F.coalesce("keeper", "key").alias("keeper"))


def _label_components(
    nodes: DataFrame, texts: DataFrame, banding: LshConfig
) -> DataFrame:
    """Return the connected component `label` of each `node` that has an edge."""
    assignments = _assign_cells(nodes).join(nodes.select("node", "key", "size"), "node")
    members = lookup(texts, assignments, ["key"]).drop("key")
    members = members.withColumn("weight", F.col("size") + _NODE_WEIGHT)
    members = checkpoint(members.dropDuplicates(["cell", "node"]))
    cells = checkpoint(_split_cells(members, banding))

    hashed_part = F.array(F.floor(hash_to_uniform("node") * F.col("parts")))
    target_parts = F.when(
        F.col("node") == F.col("centre"), _index_range(F.col("parts"))
    ).otherwise(hashed_part)
    cell_members = lookup(members, cells, ["cell"]).withColumn("group", F.col("node"))
    parts = cell_members.withColumn("part", F.explode(target_parts))
    labels = connected_components(_links(parts, F.xxhash64("cell", "part"), banding))
    if cells.filter("parts > 1").isEmpty():
        return labels

    labels = checkpoint(labels)
    candidates = _filter_link_candidates(
        relabel(cell_members.filter("parts > 1"), "group", labels), banding
    )
    merges = checkpoint(
        connected_components(_find_links_between_parts(candidates, banding))
    )
    return relabel(labels, "label", merges).union(merges.join(labels, "node", "anti"))


def _assign_cells(nodes: DataFrame) -> DataFrame:
    """Return `cell`, `node` and `rank`, such that any two nodes sharing a bucket share a cell.

    Nodes are ranked by the frequency of their half keys. Each node picks the top-ranked node across
    its buckets as its leader, and each bucket is then assigned to the cell of its nodes' top-ranked
    leader. Most documents share no half key, so their table keys are never generated.
    """
    halves = nodes.select("node", F.explode("halves").alias("half"))
    shared_halves = lookup(
        halves, halves.groupBy("half").count().filter("count > 1"), ["half"]
    )
    members = shared_halves.groupBy("node").agg(
        F.sort_array(F.collect_list("half")).alias("halves"),
        (F.sum("count") + hash_to_uniform("node")).alias("rank"),
    )
    members = checkpoint(members.filter(F.size("halves") >= 2))
    leader_aggs = F.max_by("cell", "rank").alias("cell"), F.max("rank").alias("rank")

    def find_bucket_leaders(ranked_nodes: DataFrame) -> DataFrame:
        bucketed = _assign_buckets(ranked_nodes)
        buckets = bucketed.groupBy("bucket").agg(
            *leader_aggs, F.count("*").alias("nodes")
        )
        return lookup(
            bucketed.select("bucket", "node"), buckets.filter("nodes > 1"), ["bucket"]
        )

    bucket_leaders = find_bucket_leaders(members.withColumn("cell", F.col("node")))
    node_leaders = checkpoint(
        bucket_leaders.groupBy("node")
        .agg(*leader_aggs)
        .join(members.drop("rank"), "node")
    )
    cells = find_bucket_leaders(node_leaders).select("cell", "node").distinct()
    return cells.join(members.drop("halves"), "node")


def _assign_buckets(members: DataFrame) -> DataFrame:
    """Assign each node to one `bucket` per pair of its half keys."""
    later_halves = F.slice("halves", F.col("place") + 2, F.size("halves"))
    return (
        members.select("*", F.posexplode("halves").alias("place", "first"))
        .withColumn("second", F.explode(later_halves))
        .select(*members.columns, F.xxhash64("first", "second").alias("bucket"))
    )


def _split_cells(members: DataFrame, banding: LshConfig) -> DataFrame:
    """Compute each cell's `centre` and number of `parts`, sized to fit memory and balance tasks."""
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weight_per_task = members.select(F.sum("weight") / num_partitions).scalar()
    cells = members.groupBy("cell").agg(
        F.max_by("node", "rank").alias("centre"),
        F.sum("weight").alias("weight"),
        (F.avg("weight") * _MIN_NODES).alias("least"),
    )
    capacity = F.least(
        F.greatest(weight_per_task, F.col("least")), F.lit(banding.part_shingles)
    )
    num_parts = F.ceil(F.col("weight") / F.col("room")).alias("parts")
    return cells.withColumn("room", capacity).select(
        "cell", "centre", "room", num_parts
    )


def _filter_link_candidates(members: DataFrame, banding: LshConfig) -> DataFrame:
    """Keep members that share enough shingles with the union of their cell's other groups."""
    members = checkpoint(members.withColumn("set", banding.shingle_set(F.col("text"))))
    shingles = members.select(
        "cell", "node", "group", F.explode("set").alias("shingle")
    )
    spans_groups = (F.min("group") != F.max("group")).alias("spans_groups")
    shared_shingles = (
        shingles.groupBy("cell", "shingle").agg(spans_groups).filter("spans_groups")
    )
    shared_counts = (
        lookup(shingles, shared_shingles, ["cell", "shingle"])
        .groupBy("cell", "node")
        .count()
    )
    min_sizes = members.groupBy("cell").agg(F.min("size").alias("least_size"))
    member_stats = lookup(
        members.drop("set").join(shared_counts, ["cell", "node"]), min_sizes, ["cell"]
    )
    max_overlap = F.col("count")
    min_other_size = F.greatest("count", "least_size")
    return checkpoint(
        member_stats.filter(
            banding.is_enough(max_overlap, F.col("size"), min_other_size)
        )
    )


def _find_links_between_parts(members: DataFrame, banding: LshConfig) -> DataFrame:
    """Find edges by comparing each part outside a cell's largest group with all the cell's parts."""
    weight_in_parts = F.sum(F.col("weight") / F.col("room"))
    groups = members.groupBy("cell", "group").agg(weight_in_parts.alias("weight"))
    cells = groups.groupBy("cell").agg(
        F.count("*").alias("groups"),
        F.max_by("group", "weight").alias("largest"),
        F.ceil(F.max("weight")).alias("inside"),
        F.ceil(F.sum("weight") - F.max("weight")).alias("outside"),
    )
    cell_members = lookup(members, checkpoint(cells.filter("groups > 1")), ["cell"])
    n_inside = F.col("inside")
    n_outside = F.col("outside")
    in_largest = F.col("group") == F.col("largest")
    uniform = hash_to_uniform("node")
    part = F.when(in_largest, n_outside + F.floor(uniform * n_inside)).otherwise(
        F.floor(uniform * n_outside)
    )
    other_part = F.explode(
        _index_range(F.when(in_largest, n_outside).otherwise(n_outside + n_inside))
    )
    tile = F.xxhash64(
        "cell", F.least(part, F.col("met")), F.greatest(part, F.col("met"))
    )
    return _links(cell_members.withColumn("met", other_part), tile, banding)


def _links(members: DataFrame, tile: Column, banding: LshConfig) -> DataFrame:
    tiles = members.select(tile.alias("tile"), "rank", "group", "text").repartition(
        "tile"
    )
    sorted_tiles = tiles.sortWithinPartitions("tile", F.desc("rank"))
    return sorted_tiles.mapInArrow(banding.link_tiles, "a long, b long")


def _index_range(limit: Column) -> Column:
    return F.sequence(F.lit(0), limit - 1)
