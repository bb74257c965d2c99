"""Score documents by pseudo-likelihood under a masked language model trained on the corpus.

Each token is masked in turn and predicted from its left and right context, and the
log-probabilities are summed (Salazar et al., 2020). A token is an ASCII-lowercased word. The 512
most frequent tokens each get their own class, and the rest are hashed into 512 classes by their
first and last byte. The network predicts the class, and corpus counts give the probability of the
token within that class.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from table_publish.llm.documents import (
    count_tokens,
    iter_chunks,
    map_texts,
    row_key,
    text_or_empty,
)
from table_publish.llm.hash_index import HashIndex
from table_publish.llm.window_network import (
    CLASSES,
    PADDING_CLASS,
    NetworkShape,
    WindowNetwork,
)
from table_publish.llm.words import (
    Words,
    to_list_array,
    concat_ranges,
    reduce_segments,
    mix64,
)
from table_publish.operators.skew import lookup
from table_publish.storage import checkpoint

Batches = Iterable[pa.RecordBatch]

_NUM_SPELLING_BUCKETS = CLASSES // 2
_SPELLING_BUCKET_MASK = np.uint64(_NUM_SPELLING_BUCKETS - 1)
_SPELLING_BUCKET_LOOKUP = (
    mix64(np.arange(2**16, dtype=np.uint64)) % _NUM_SPELLING_BUCKETS
).astype(np.uint16)
_TRAINING_BATCH, _SCORING_BATCH = 4096, 8192
_WEIGHTS_PER_ROW = 512
_SCORE_SUMS_SCHEMA = (
    "struct<n_tokens: bigint, log_likelihood: double, others: array<bigint>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Every token of every document is masked and trained on once per epoch.

    Each epoch is split into `phases`, one per shard of the documents. In each phase, every task
    trains a replica of the network, and the replicas' weights are then averaged.

    Token counts are exact. Each task holds counts for at most `max_tokens` of the most frequent
    tokens, and the rest are joined in, so `max_tokens` limits memory without affecting scores.
    """

    shape: NetworkShape = NetworkShape()
    max_tokens: int = 2**18
    epochs: int = 1
    phases: int = 3
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """The corpus counts held in memory by each task.

    Each `common` token has its own class. `log_uses` holds the log counts of the `known` tokens.
    """

    common: HashIndex
    class_counts: np.ndarray
    known: HashIndex
    log_uses: np.ndarray


@dataclass(frozen=True)
class MaskedModel:
    """A trained model. `other_counts` holds the `uses` of each recurring out-of-vocabulary `token`."""

    vocabulary: Vocabulary
    other_counts: DataFrame
    shape: NetworkShape
    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `log_likelihood` (in nats) and `pseudo_perplexity`.

        A text without tokens has a log-likelihood of 0 and a null perplexity. Tokens not seen in
        the corpus get a count of 1.
        """
        score_fn = partial(
            _sum_log_likelihoods, self.vocabulary, self.shape, self.weights
        )
        scored = documents.select(
            "doc_id",
            map_texts(score_fn, _SCORE_SUMS_SCHEMA, text_or_empty()).alias("sums"),
        )
        scored = self._with_other_counts(scored.select("doc_id", "sums.*"))
        perplexity = F.exp(-F.try_divide("log_likelihood", "n_tokens")).alias(
            "pseudo_perplexity"
        )
        return scored.select("doc_id", "n_tokens", "log_likelihood", perplexity)

    def _with_other_counts(self, scored: DataFrame) -> DataFrame:
        """Apply the true counts of out-of-vocabulary tokens (`others`), first scored with count 1."""
        if self.other_counts.isEmpty():
            return scored
        scored = checkpoint(scored.withColumn("row", F.monotonically_increasing_id()))
        oov_tokens = scored.select("row", F.explode("others").alias("token"))
        oov_counts = lookup(oov_tokens, self.other_counts, ["token"])
        corrections = oov_counts.groupBy("row").agg(F.sum(F.log("uses")).alias("gain"))
        joined = scored.join(corrections, "row", "left")
        return joined.withColumn(
            "log_likelihood", F.col("log_likelihood") + F.zeroifnull("gain")
        )


def score_pseudo_likelihood(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train a model on `documents` and score them with `MaskedModel.score`.

    Out-of-distribution text gets a high perplexity, while repetitive junk gets a very low one.
    """
    return train_masked_model(documents, config).score(documents)


def train_masked_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Count the corpus's tokens and train a masked language model. Rows are not deduplicated.

    The weights depend slightly on how the rows are partitioned. A corpus without tokens yields a
    model that predicts a uniform distribution over classes.
    """
    shard_id = F.pmod(F.xxhash64(row_key()), F.lit(config.phases))
    texts = documents.select(text_or_empty().alias("text"), shard_id.alias("part"))
    counts = checkpoint(count_tokens(texts, lambda chunk: _hash_tokens(chunk)[0]))
    is_known = F.col("uses") > _unknown_count_threshold(counts, config.max_tokens)
    vocabulary = _build_vocabulary(counts, counts.filter(is_known))
    weights = WindowNetwork.untrained(
        config.shape, vocabulary.class_counts, config.seed
    ).values
    for phase in range(config.epochs * config.phases):
        shard = texts.filter(F.col("part") == phase % config.phases).select("text")
        weights = _train_and_average_weights(
            weights, vocabulary.common, shard, config, phase
        )
    other_counts = counts.filter(~is_known & (F.col("uses") > 1))
    return MaskedModel(vocabulary, other_counts, config.shape, weights)


def build_masked_examples(
    texts: pa.Array, common_tokens: HashIndex, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's context, class and hash, plus the token offsets delimiting the texts."""
    tokens, bounds = _hash_tokens(texts)
    classes = (tokens & _SPELLING_BUCKET_MASK).astype(np.int16)
    positions, token_ids = common_tokens.matches(tokens)
    classes[positions] = _NUM_SPELLING_BUCKETS + token_ids
    window_starts = concat_ranges(
        bounds[:-1] + np.arange(len(texts)) * radius, np.diff(bounds)
    )
    padded = np.full(len(tokens) + len(bounds) * radius, PADDING_CLASS, np.int16)
    padded[radius:][window_starts] = classes
    context_columns = [
        padded[offset:].take(window_starts)
        for offset in range(2 * radius + 1)
        if offset != radius
    ]
    return np.column_stack(context_columns), classes, tokens, bounds


def _sum_log_likelihoods(
    vocabulary: Vocabulary, shape: NetworkShape, weights: np.ndarray, texts: pa.Array
) -> pa.Array:
    contexts, classes, tokens, bounds = build_masked_examples(
        texts, vocabulary.common, shape.reach
    )
    scores = (-np.log(np.maximum(vocabulary.class_counts, 1))).take(classes)
    known_positions, token_ids = vocabulary.known.matches(tokens)
    np.add.at(scores, known_positions, vocabulary.log_uses.take(token_ids))
    network = WindowNetwork(shape, weights)
    for start in range(0, len(scores), _SCORING_BATCH):
        batch = slice(start, start + _SCORING_BATCH)
        scores[batch] += network.log_probabilities(contexts[batch], classes[batch])
    oov_positions = np.delete(np.arange(len(tokens)), known_positions)
    sums = {
        "n_tokens": np.diff(bounds),
        "log_likelihood": reduce_segments(np.add, scores, bounds),
        "others": to_list_array(
            tokens[oov_positions].view(np.int64), np.searchsorted(oov_positions, bounds)
        ),
    }
    return pa.record_batch(sums).to_struct_array()


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each token, storing its spelling bucket in the lowest bits."""
    words = Words.of(pc.ascii_lower(texts))
    first_bytes = words.data.take(words.starts)
    last_bytes = words.data.take(words.ends - 1)
    buckets = _SPELLING_BUCKET_LOOKUP.take(
        first_bytes.astype(np.uint16) << 8 | last_bytes
    )
    return words.hashes() & ~_SPELLING_BUCKET_MASK | buckets, words.bounds


def _unknown_count_threshold(counts: DataFrame, max_tokens: int) -> int:
    """Return the smallest positive count that at most `max_tokens` tokens exceed."""
    # N token occurrences yield fewer than sqrt(2 N) distinct counts, so this window stays small.
    cumulative_tokens = F.sum("count").over(Window.orderBy(F.desc("uses")))
    histogram = (
        counts.groupBy("uses").count().withColumn("as_common", cumulative_tokens)
    )
    return (
        histogram.filter(F.col("as_common") > max_tokens).agg(F.max("uses")).first()[0]
        or 1
    )


def _build_vocabulary(counts: DataFrame, known_counts: DataFrame) -> Vocabulary:
    def collect_sorted(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        keys, values = (column.to_numpy() for column in df.toArrow().columns)
        order = np.argsort(keys.view(np.uint64))
        return keys.view(np.uint64)[order], values[order]

    common, common_counts = collect_sorted(
        counts.orderBy(F.desc("uses"), "token").limit(CLASSES - _NUM_SPELLING_BUCKETS)
    )
    buckets, bucket_counts = collect_sorted(
        counts.groupBy(F.pmod("token", F.lit(_NUM_SPELLING_BUCKETS))).sum("uses")
    )
    # Add-one smoothing: each spelling bucket reserves one count for an unseen token.
    class_counts = np.append(
        np.ones(_NUM_SPELLING_BUCKETS), np.zeros(CLASSES - _NUM_SPELLING_BUCKETS)
    )
    class_counts[buckets] += bucket_counts
    np.subtract.at(class_counts, common % _NUM_SPELLING_BUCKETS, common_counts)
    class_counts[_NUM_SPELLING_BUCKETS : _NUM_SPELLING_BUCKETS + len(common)] = (
        common_counts
    )
    tokens, token_counts = collect_sorted(known_counts)
    return Vocabulary(
        HashIndex(common), class_counts, HashIndex(tokens), np.log(token_counts)
    )


def _train_and_average_weights(
    weights: np.ndarray,
    common_tokens: HashIndex,
    texts: DataFrame,
    config: TrainingConfig,
    phase: int,
) -> np.ndarray:
    """Train one replica per partition with AdaGrad, then average them, weighted by example count."""

    def train_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(config.shape, weights.copy())
        rng = np.random.default_rng([config.seed, phase])
        squared_grad_sum = np.ones_like(network.values)
        num_examples = 0
        for chunk in iter_chunks(batches):
            contexts, classes, _, _ = build_masked_examples(
                chunk["text"], common_tokens, config.shape.reach
            )
            shuffled_indices = rng.permutation(len(classes))
            num_examples += len(shuffled_indices)
            for start in range(0, len(shuffled_indices), _TRAINING_BATCH):
                batch = shuffled_indices[start : start + _TRAINING_BATCH]
                grad = network.gradient(
                    contexts.take(batch, axis=0), classes.take(batch)
                )
                squared_grad_sum += grad * grad
                network.values -= (
                    config.learning_rate * grad / np.sqrt(squared_grad_sum)
                )
        if num_examples:
            yield _to_record_batch(
                np.append(network.values, np.float32(1)) * num_examples
            )

    def sum_weights(batches: Batches) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, values in zip(batch["row"].to_pylist(), batch["values"]):
                totals[row] = totals.get(row, 0) + values.values.to_numpy().astype(
                    np.float64
                )
        for row, total in totals.items():
            yield pa.record_batch({"row": [row], "values": [total.astype(np.float32)]})

    schema = "row long, values array<float>"
    summed = (
        texts.mapInArrow(train_partition, schema)
        .repartition("row")
        .mapInArrow(sum_weights, schema)
        .toArrow()
    )
    totals = pc.list_flatten(summed.sort_by("row")["values"]).to_numpy()
    return totals[:-1] / totals[-1] if len(totals) else weights


def _to_record_batch(values: np.ndarray) -> pa.RecordBatch:
    bounds = np.append(np.arange(0, len(values), _WEIGHTS_PER_ROW), len(values))
    return pa.record_batch(
        {"row": np.arange(len(bounds) - 1), "values": to_list_array(values, bounds)}
    )
