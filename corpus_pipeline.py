"""Turn raw documents into packed training sequences: quality classifier, rule filters, near-deduplication, packing.

Each stage reads the output of the previous one. Every stage except packing is a filter that preserves the input
columns, regardless of their names. Duplicate rows are kept or dropped together, and each copy is packed. Empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.llm import jobs
from tidemark.llm.jaccard_join import drop_near_duplicates
from tidemark.llm.quality_classifier import fit_quality_model, score_quality
from tidemark.llm.quality_rules import apply_rules, calibrate_rules
from tidemark.llm.runtime import filter_with_derived_columns
from tidemark.sources.tables import read_table
from tidemark.workspace import materialize


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose classifier score meets the quality threshold. Null text is scored as an empty string."""
    model = fit_quality_model(docs, jobs.training_labels(spark, sf_dir))
    return filter_with_derived_columns(
        docs,
        ["text"],
        lambda df: score_quality(df, model),
        col("score") >= jobs.QUALITY_THRESHOLD,
    )


def enforce_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that pass the base rules and the thresholds calibrated on ``docs``. Drop null and short texts."""
    calibration = calibrate_rules(docs, read_table(spark, sf_dir, "labels"))
    return filter_with_derived_columns(
        docs, ["text", "lang"], lambda df: apply_rules(df, calibration), col("kept")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (5-word shingles, Jaccard >= 0.8) and all texts with no words."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per piece with its position and token IDs."""
    return jobs.pack_into_pieces(docs)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", enforce_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
