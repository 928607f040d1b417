"""Logistic regression for the risk that a file's replay is left unfinished, using features known at registration."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    floor,
    lit,
    log1p,
    size,
    split,
    substring_index,
    transform,
    when,
)

from tidemark.functions.stages import is_pending
from tidemark.workspace import materialize

# Feature hashing fixes the number of weights, regardless of the number of hosts and services.
_NUM_HASH_FEATURES = 1 << 16
# L2 regularization strength as a pseudo-count of files, so its effect shrinks as the training set grows.
_PRIOR_STRENGTH = 4.0
_MAX_ITERATIONS = 25
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class ReplayRiskModel:
    """A fitted classifier, or just the base rate if the training data had fewer than two classes."""

    base_rate: float
    pipeline: PipelineModel | None

    @classmethod
    def fit(cls, files: DataFrame) -> ReplayRiskModel:
        """Fit on replay tracker rows. Files with the same features and label are grouped into one weighted example."""
        examples = files.groupBy(
            _feature_tokens(), is_pending().cast("double").alias("label")
        ).count()
        examples = materialize(examples, "risk-examples")
        class_counts = dict(examples.groupBy("label").sum("count").collect())
        total = sum(class_counts.values())
        base_rate = (class_counts.get(1.0, 0) + 1) / (total + 2)
        if len(class_counts) < 2:
            return cls(base_rate, None)
        hashing_tf = HashingTF(
            inputCol="traits",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        )
        classifier = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_STRENGTH / total,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        return cls(base_rate, Pipeline(stages=[hashing_tf, classifier]).fit(examples))

    def predict(self, files: DataFrame) -> DataFrame:
        """Add ``risk``, which depends only on ``id``, ``replay`` and ``created_date``."""
        if self.pipeline is None:
            return files.withColumn("risk", lit(self.base_rate))
        scored = self.pipeline.transform(files.select("*", _feature_tokens()))
        return scored.select(
            *files.columns, vector_to_array("probability")[1].alias("risk")
        )


def _feature_tokens() -> Column:
    """Build feature tokens from the file's path directories, replay settings and creation hour."""
    path = split("id", "/")
    directories = transform(
        F.slice(path, 1, size(path) - 1),
        lambda name, depth: concat_ws(":", depth, name),
    )
    settings = transform(split(coalesce("replay", lit("")), ";"), _bucketize_setting)
    hour = concat_ws(":", lit("hour"), F.hour("created_date"))
    return concat(directories, settings, array(hour)).alias("traits")


def _bucketize_setting(setting: Column) -> Column:
    """Replace an integer value, such as a size, in a ``name=value`` setting with its log2 bucket."""
    name = substring_index(setting, "=", 1)
    value = substring_index(setting, "=", -1)
    bucket = floor(log1p(value.cast("double")) / math.log(2))
    return when(value.rlike(r"\A[0-9]+\z"), concat_ws("~", name, bucket)).otherwise(
        setting
    )
