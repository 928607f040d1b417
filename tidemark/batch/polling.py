"""Deliver the change feed in batches and commit the cursors.

Changes are written first, and the cursors are then computed from the written rows. Delivery is at-least-once:
a failure between the two steps redelivers those changes but never skips any.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tidemark.operators import cursors, pages
from tidemark.operators.topics import Topic
from tidemark.sources.batch_table import BatchTable
from tidemark.workspace import materialize


def poll_topic(
    changes_df: DataFrame,
    topic: Topic,
    cursor_table: BatchTable,
    output_path: str,
    page_rows: int = cursors.PAGE_SIZE,
    *,
    shards: Sequence[str] = (),
    until_version: int | None = None,
) -> DataFrame:
    """Deliver the topic's next page from every shard to the table at ``output_path``, and return it.

    Passing ``shards``, as provided by a ``ShardList``, limits the scan to the files near the page's version range.
    Versions above ``until_version`` are deferred to later polls.
    """
    if until_version is not None:
        changes_df = changes_df.filter(col("doc_version") <= until_version)
    return _deliver_changes(
        pages.fetch_topic_page(
            changes_df, topic, cursor_table.read(), page_rows, shards
        ),
        cursor_table,
        output_path,
    )


def drain_topic(
    changes_df: DataFrame,
    topic: Topic,
    cursor_table: BatchTable,
    output_path: str,
    page_rows: int = cursors.PAGE_SIZE,
) -> DataFrame:
    """Deliver all pending changes for the topic, and return them with each page's ``poll_no``.

    The pages match those of repeated polls, but are computed in a single pass.
    """
    return _deliver_changes(
        cursors.assign_page_numbers(
            _get_pending_changes(changes_df, topic, cursor_table), page_rows
        ),
        cursor_table,
        output_path,
    )


def summarize_polls(delivered_df: DataFrame) -> DataFrame:
    """Return the change count and version range per shard and poll in the output of ``drain_topic``."""
    return delivered_df.groupBy("shard", "poll_no").agg(
        count("*").alias("delivered"),
        F.min("doc_version").alias("first_version"),
        F.max("doc_version").alias("cursor_version"),
    )


def poll_all_topics(
    changes_df: DataFrame,
    topics_df: DataFrame,
    cursor_table: BatchTable,
    page_rows: int = cursors.PAGE_SIZE,
    *,
    shards: Sequence[str] = (),
) -> DataFrame:
    """Advance every topic by one page and return all cursors, each with its ``delivered`` count."""
    current_cursors_df = cursor_table.read()
    cursor_updates_df = pages.compute_next_positions(
        changes_df, topics_df, current_cursors_df, page_rows, shards
    )
    new_cursors_df = materialize(
        cursors.advance_cursor(cursor_updates_df, current_cursors_df), "positions"
    )
    cursor_table.append(cursor_updates_df)
    return new_cursors_df


def rewind_topics(
    changes_df: DataFrame, cursor_table: BatchTable, since: Column
) -> DataFrame:
    """Rewind the cursors to before ``since`` and return the updates. Must not run while any topic is polling."""
    cursor_updates_df = cursors.rewind(changes_df, cursor_table.read(), since)
    cursor_table.rewrite(
        lambda _: cursor_updates_df.withColumnRenamed("new_cursor", "cursor_version")
    )
    return cursors.with_reopened_count(cursor_updates_df, changes_df)


def _get_pending_changes(
    changes_df: DataFrame, topic: Topic, cursor_table: BatchTable
) -> DataFrame:
    pending_df = topic.select(
        cursors.changes_since(changes_df, cursor_table.read(), topic.topic_id)
    )
    return pending_df.select(lit(topic.topic_id).alias("topic_id"), "*")


def _deliver_changes(
    changes_df: DataFrame, cursor_table: BatchTable, output_path: str
) -> DataFrame:
    delivered_df = BatchTable(
        changes_df.sparkSession, output_path, changes_df.schema
    ).append(changes_df)
    cursor_table.append(cursors.compute_cursor_updates(delivered_df))
    return delivered_df
