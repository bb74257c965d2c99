"""Classify document quality with regularised quadratic discriminant analysis (QDA).

Each class is a Gaussian over 12 transformed text features. Low-quality text varies far more than
prose, so the two covariances differ widely, which a linear classifier could not exploit. They are
shrunk towards the pooled covariance and a diagonal target (Friedman, 1989), so few labels suffice.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from table_publish.llm.documents import map_texts, text_or_empty
from table_publish.llm.words import (
    Words,
    distinct,
    reduce_segments,
    matrix_to_list_array,
    shingle_hashes,
)
from table_publish.operators.skew import lookup
from table_publish.storage import checkpoint

DEFAULT_THRESHOLD = 0.7

SIZE_FEATURES = ("words", "word_length", "word_length_spread", "words_per_line")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "symbols",
    "stops",
    "short_words",
    "repeated_words",
    "commonest_word",
    "repeated_phrases",
)
STATISTICS = SIZE_FEATURES + RATIO_FEATURES

_SENTENCE_PUNCTUATION = ".,"
_SYMBOLS = "".join(
    char for char in string.punctuation if char not in _SENTENCE_PUNCTUATION
)


@dataclass(frozen=True)
class ClassDensity:
    """A class-conditional Gaussian. `whitener` is the inverse of its covariance's Cholesky factor."""

    log_prior: float
    mean: np.ndarray
    whitener: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density plus the log prior, omitting the constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(
            axis=1
        )
        return (
            self.log_prior
            + np.log(self.whitener.diagonal()).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """Class densities for bad and good documents. A class with no training examples is None."""

    bad: ClassDensity | None
    good: ClassDensity | None

    def score(self, statistics: Column) -> Column:
        """Return P(good). It is 1 if training had no bad examples, else 0 if it had no good ones."""
        if self.bad is None or self.good is None:
            return F.lit(float(self.bad is None))

        def posterior(batch: pa.Array) -> pa.Array:
            features = batch.flatten().to_numpy().reshape(-1, len(STATISTICS))
            log_odds = self.good.log_density(features) - self.bad.log_density(features)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return F.arrow_udf(posterior, "double")(statistics)


def score_quality(
    documents: DataFrame, labels: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Fit a model on `labels` and return `doc_id`, `score` and `predicted` for each document.

    Scores depend only on the text. An empty text has all-zero features and is scored like any
    other. `predicted` is 1 when the score is at least `threshold`. The texts are scanned once.
    """
    features_df = checkpoint(compute_document_statistics(documents))
    score = fit_quality_model(features_df, labels).score(F.col("statistics"))
    scored = features_df.select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows that `score_quality` predicts to be good. No text is shuffled."""
    model = fit_quality_model(compute_document_statistics(documents), labels)
    return documents.filter(model.score(text_statistics(text_or_empty())) >= threshold)


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and the text feature vector (`statistics`) for each document."""
    return documents.select(
        "doc_id", text_statistics(text_or_empty()).alias("statistics")
    )


def text_statistics(text: Column) -> Column:
    """Compute `STATISTICS`, applying log1p to sizes and an arcsine square root transform to ratios."""
    return map_texts(_compute_statistics, "array<double>", text)


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.25,
    sphering: float = 0.03,
) -> QualityModel:
    """Fit the model on the rows of `features_df` whose `quality` in `labels` is 0 or 1.

    Null labels and labels with no matching document are ignored. Duplicate labels count once, and a
    document with both labels counts for both classes. `pooling` is the shrinkage weight of the
    pooled covariance. `sphering`, which must be positive, is the shrinkage weight of the diagonal
    matrix of feature variances.
    """
    if not (0 <= pooling <= 1 and 0 < sphering <= 1):
        raise ValueError("pooling must lie in [0, 1] and sphering in (0, 1]")
    moments = _moments_by_class(features_df, labels)
    if not moments:
        return QualityModel(None, None)
    total_count, _, overall_cov = _fit_gaussian(sum(moments.values()))
    class_stats = {label: _fit_gaussian(matrix) for label, matrix in moments.items()}
    pooled_cov = (
        sum(count * covariance for count, _, covariance in class_stats.values())
        / total_count
    )
    diagonal_cov = np.diag(np.maximum(overall_cov.diagonal(), 1e-3))

    densities = {}
    for label, (count, mean, covariance) in class_stats.items():
        shrunk_cov = (1 - pooling) * covariance + pooling * pooled_cov
        cholesky_factor = np.linalg.cholesky(
            (1 - sphering) * shrunk_cov + sphering * diagonal_cov
        )
        densities[label] = ClassDensity(
            np.log(count / total_count), mean, np.linalg.inv(cholesky_factor)
        )
    return QualityModel(densities.get(0), densities.get(1))


def _moments_by_class(
    features_df: DataFrame, labels: DataFrame
) -> dict[int, np.ndarray]:
    """Sum the outer products of the vectors (1, statistics) for each class."""
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    terms = ["1D", *(f"statistics[{index}]" for index in range(len(STATISTICS)))]
    rows, columns = np.triu_indices(len(terms))
    sum_exprs = ", ".join(
        f"sum({terms[row]} * {terms[column]})" for row, column in zip(rows, columns)
    )
    totals = (
        lookup(features_df, valid_labels, ["doc_id"])
        .groupBy("quality")
        .agg(F.expr(f"array({sum_exprs})"))
    )
    moments = {}
    for label, values in totals.collect():
        matrix = moments[int(label)] = np.empty((len(terms), len(terms)))
        matrix[rows, columns] = matrix[columns, rows] = values
    return moments


def _fit_gaussian(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    count = moments[0, 0]
    mean = moments[0, 1:] / count
    return count, mean, moments[1:, 1:] / count - np.outer(mean, mean)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    _, word_freqs, vocabulary_bounds = distinct(hashes, words.bounds)
    trigrams, trigram_bounds = shingle_hashes(hashes, words.bounds, 3)
    *_, distinct_trigram_bounds = distinct(trigrams, trigram_bounds)
    text_bytes = words.data.tobytes()

    def count_chars(characters: str) -> np.ndarray:
        mask = text_bytes.translate(
            bytes(chr(byte) in characters for byte in range(256))
        )
        positions = np.flatnonzero(np.frombuffer(mask, bool))
        return np.diff(np.searchsorted(positions, words.text_bounds))

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return reduce_segments(np.add, values, words.bounds) / word_count

    word_count = np.maximum(words.counts, 1)
    mean_length = average_over_words(lengths)
    total_word_bytes = np.maximum(mean_length * word_count, 1)
    trigram_count = np.diff(trigram_bounds)
    features = {
        "words": words.counts,
        "word_length": mean_length,
        "word_length_spread": np.sqrt(
            np.maximum(average_over_words(lengths**2) - mean_length**2, 0)
        ),
        "words_per_line": words.counts / (count_chars("\n") + 1),
        "capitals": count_chars(string.ascii_uppercase) / total_word_bytes,
        "digits": count_chars(string.digits) / total_word_bytes,
        "symbols": count_chars(_SYMBOLS) / total_word_bytes,
        "stops": count_chars(_SENTENCE_PUNCTUATION) / total_word_bytes,
        "short_words": average_over_words(lengths <= 3),
        "repeated_words": (words.counts - np.diff(vocabulary_bounds)) / word_count,
        "commonest_word": reduce_segments(np.maximum, word_freqs, vocabulary_bounds)
        / word_count,
        "repeated_phrases": (trigram_count - np.diff(distinct_trigram_bounds))
        / word_count,
    }
    sizes = [np.log1p(features[name]) for name in SIZE_FEATURES]
    ratios = [
        np.arcsin(np.sqrt(np.minimum(features[name], 1))) for name in RATIO_FEATURES
    ]
    return matrix_to_list_array(np.column_stack(sizes + ratios))
