"""Deduplication by key, keeping the latest or the earliest record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct, when

# A change is identified by shard and version, and ordered by version first.
CHANGE_KEY = ("shard", "doc_version")
CHANGE_ORDER = ("doc_version", "shard")


def latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = CHANGE_ORDER,
    **measures: Column,
) -> DataFrame:
    """Return the latest row for each key according to ``order``, with nulls ranked lowest.

    Rows are partially aggregated before the shuffle, so a hot key shuffles only one row per task.
    ``measures`` are additional per-key aggregates; a measure replaces any column with the same name.
    """
    value_columns = [
        column
        for column in rows.columns
        if column not in key and column not in measures
    ]
    aggregated_df = rows.groupBy(*key).agg(
        max_by(struct(*value_columns), struct(*order)).alias("_latest"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return aggregated_df.select(*key, "_latest.*", *measures)


def get_first_changes(changes_df: DataFrame) -> DataFrame:
    """Return the earliest change for each document."""
    first_change = min_by(struct(*changes_df.columns), struct(*CHANGE_ORDER)).alias(
        "_first"
    )
    return changes_df.groupBy("id").agg(first_change).select("_first.*")


def latest_value(value_col: str, order: Column) -> Column:
    """Return an aggregate expression for the latest non-null value according to ``order``."""
    return max_by(value_col, when(col(value_col).isNotNull(), order))
