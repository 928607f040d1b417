"""Naive Bayes classifier that predicts a document's severity from the hashed words of its message."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    least,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from tidemark.functions.log_lines import SEVERITIES, mask_identifiers
from tidemark.workspace import materialize

# Feature hashing fixes the number of weights per severity, regardless of the collection's size.
_NUM_HASH_FEATURES = 1 << 16
_SMOOTHING = 0.05


@dataclass(frozen=True)
class SeverityModel:
    """A fitted classifier, or an empty model if there was no training data.

    Attributes:
        severities: The severities seen in training, in the order of the classifier's labels.
        trust: Per-severity calibration factor that scales the classifier's confidence to its training
            precision. Naive Bayes treats correlated words as independent, so it is overconfident.
        pipeline: The feature hashing and classification stages.
    """

    severities: tuple[str, ...] = ()
    trust: tuple[float, ...] = ()
    pipeline: PipelineModel | None = None

    @classmethod
    def fit(cls, documents: DataFrame) -> SeverityModel:
        """Fit on all documents with a valid severity. Duplicates are grouped into one weighted example."""
        valid_docs = documents.filter(col("severity").isin(*SEVERITIES))
        examples = materialize(
            valid_docs.groupBy(_words(), "severity").count(), "severity-examples"
        )
        severities = sorted(
            row.severity for row in examples.select("severity").distinct().collect()
        )
        if not severities:
            return cls()
        examples = examples.withColumn(
            "label", array_position(lit(severities), col("severity")) - 1
        )
        hashing_tf = HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        )
        pipeline = Pipeline(
            stages=[hashing_tf, NaiveBayes(weightCol="count", smoothing=_SMOOTHING)]
        ).fit(examples)

        n_correct = F.sum(
            when(col("prediction") == col("label"), col("count")).otherwise(0)
        )
        total_confidence = F.sum(_prediction_confidence() * col("count"))
        calibration = dict(
            pipeline.transform(examples)
            .groupBy("prediction")
            .agg(n_correct / total_confidence)
            .collect()
        )
        return cls(
            tuple(severities),
            tuple(calibration.get(label, 1.0) for label in range(len(severities))),
            pipeline,
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``predicted_severity`` and its ``confidence``, both based only on the message."""
        if self.pipeline is None:
            scored = documents
            severity = lit(None).cast("string")
            confidence = lit(None).cast("double")
        else:
            scored = self.pipeline.transform(documents.select("*", _words()))
            label = col("prediction").cast("int")
            severity = lit(list(self.severities))[label]
            confidence = least(
                _prediction_confidence() * lit(list(self.trust))[label], lit(1.0)
            )
        return scored.select(
            *documents.columns,
            severity.alias("predicted_severity"),
            confidence.alias("confidence"),
        )


def _prediction_confidence() -> Column:
    return array_max(vector_to_array("probability"))


def _words() -> Column:
    """Tokenize the full message into distinct lowercase words, excluding numbers and identifiers."""
    text = lower(mask_identifiers(coalesce("message", lit(""))))
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}]+"), 0)).alias(
        "words"
    )
