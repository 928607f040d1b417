"""Helpers for defining the holdout split and joining labels to a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32

from tidemark.operators.columns import exact_column
from tidemark.operators.joins import prefilter_by_batch_keys


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a row is in the one-third holdout split: the CRC-32 of its id as a string is 1 modulo 3."""
    return crc32(exact_column(doc_id).cast("string").cast("binary")) % 3 == 1


def labelled(
    docs: DataFrame, labels: DataFrame, doc_id: str, label_col: str, *features: Column
) -> DataFrame:
    """Return the ``doc_id``, ``features`` and ``label`` of each labelled document.

    Valid labels are 0 and 1. Other values, nulls and ids with conflicting labels are treated as unlabelled, and
    repeated labels are deduplicated. Most unlabelled documents are filtered out before features are computed,
    and no text is shuffled.
    """
    label_value = exact_column(label_col).try_cast("double")
    valid_labels = labels.filter(label_value.isin(0, 1)).select(
        exact_column(doc_id), label_value.cast("int").alias("label")
    )
    label_ranges = valid_labels.groupBy(doc_id).agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    join_key = exact_column(doc_id).cast(docs.schema[doc_id].dataType)
    consistent_labels = label_ranges.filter("label = highest").select(
        join_key.alias("doc_id"), "label"
    )
    candidates = prefilter_by_batch_keys(
        docs, valid_labels.select(join_key.alias(doc_id)), [doc_id]
    )
    return candidates.select(exact_column(doc_id).alias("doc_id"), *features).join(
        consistent_labels, "doc_id"
    )
