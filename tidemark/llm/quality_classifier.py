"""Document quality classifier using regularised quadratic discriminant analysis on transformed text statistics.

Each class is modelled as a Gaussian. Its covariance is shrunk towards the pooled covariance and then towards a
multiple of the identity (Friedman, "Regularized discriminant analysis", 1989), which keeps the model stable with
small samples and constant features. Training only needs sums, so it uses every labelled row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, posexplode

from tidemark.llm import arrays
from tidemark.llm.labels import labelled
from tidemark.llm.runtime import make_arrow_udf, sanitize_text
from tidemark.llm.text_statistics import compute_text_counts

# (numerator, denominator) pairs of text counts.
RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_letters", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_sentence_marks", "word_chars"),
    ("n_capitals", "n_letters"),
    ("n_distinct_words", "n_words"),
    ("top_word_count", "n_words"),
    ("n_short_words", "n_words"),
    ("n_letterless_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)
N_FEATURES = len(RATIO_FEATURES) + 3

_MIN_SCALE = 1e-2


@dataclass(frozen=True)
class Gaussian:
    """The distribution of one class. ``whitening`` is the precomputed inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        """Build a Gaussian from a mean, covariance and class prior."""
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant, using the Mahalanobis distance."""
        return self.log_weight - 0.5 * np.square(
            (features - self.mean) @ self.whitening.T
        ).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one Gaussian each for bad and good documents."""

    bad: Gaussian
    good: Gaussian

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each row belongs to the good class."""
        return 0.5 + 0.5 * np.tanh(
            0.5 * (self.good.log_density(features) - self.bad.log_density(features))
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    pooling: float = 0.1,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the model on all documents that ``labels`` marks as good (1) or bad (0).

    ``pooling`` is the weight of the pooled covariance. ``shrinkage``, which must be positive, is the weight of
    the identity on standardised features. If either class has no examples, every text is scored with the smoothed
    fraction of good labels, or 0.5 if there are no labels. Duplicate documents count once per row. Each task
    needs memory of about thirty times the size of its longest text.
    """
    features_udf = make_arrow_udf(
        docs.sparkSession, _extract_feature_lists, "array<double>"
    )
    examples = labelled(
        docs, labels, doc_id, label, features_udf(sanitize_text(text)).alias("features")
    )
    # Prepend a constant feature so that the summed outer products also contain the count and the feature sums.
    augmented = examples.select("label", concat(array(lit(1.0)), "features").alias("x"))
    grouped = augmented.select(
        "label", "x", posexplode("x").alias("row", "factor")
    ).groupBy("label", "row")
    totals = grouped.agg(
        array(*[F.sum(col("factor") * col("x")[i]) for i in range(N_FEATURES + 1)])
    )
    moments = np.zeros((2, N_FEATURES + 1, N_FEATURES + 1))
    for label_value, row, products in totals.collect():
        moments[label_value, row] = products
    return _build_model_from_moments(moments, pooling, shrinkage)


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability that the full text is good. Null text is treated as empty."""
    score_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: pa.array(model.score(extract_features(texts))),
        "double",
    )
    return docs.withColumn("score", score_udf(sanitize_text(text)))


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: arcsine-transformed ratios (to stabilise variance) and log-scaled sizes."""
    counts = compute_text_counts(texts)
    ratios = [
        np.arcsin(np.sqrt(counts[num] / np.maximum(counts[denom], 1)))
        for num, denom in RATIO_FEATURES
    ]
    n_words = counts["n_words"]
    sizes = [
        n_words,
        counts["word_chars"] / np.maximum(n_words, 1),
        n_words / np.maximum(counts["n_lines"], 1),
    ]
    return np.column_stack([*ratios, *np.log1p(sizes)])


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return arrays.to_lists(
        extract_features(texts).ravel(), np.arange(len(texts) + 1) * N_FEATURES
    )


def _build_model_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    class_counts = moments[:, 0, 0]
    priors = (class_counts + 1) / (class_counts.sum() + 2)
    if not class_counts.all():
        return QualityModel(
            *[
                Gaussian.of(np.zeros(N_FEATURES), np.eye(N_FEATURES), prior)
                for prior in priors
            ]
        )
    means = moments[:, 0, 1:] / class_counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / class_counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled = np.average(covariances, axis=0, weights=class_counts)
    shrinkage_target = np.diag(np.maximum(np.diag(pooled), _MIN_SCALE**2))
    regularised = (1 - shrinkage) * (
        (1 - pooling) * covariances + pooling * pooled
    ) + shrinkage * shrinkage_target
    return QualityModel(*map(Gaussian.of, means, regularised, priors))
