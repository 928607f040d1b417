"""Batch jobs that read ``doc_changes`` incrementally for the ``topics``, starting from their ``topic_cursors``.

Jobs that update cursors store them in ``<output>/cursors``, which is seeded from ``topic_cursors``.
Rerunning a job with the same ``output`` resumes from the stored cursors.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.batch import polling
from tidemark.functions.predicates import contains, is_in, holds, in_range, starts_with
from tidemark.functions.timestamps import instant_literal
from tidemark.operators import cursors
from tidemark.operators.overtaken import find_missed_changes
from tidemark.operators.topics import (
    MATCH_ALL,
    Topic,
    compute_topic_coverage,
    select_topic_fields,
    apply_topic_filter,
)
from tidemark.operators.tracker import PAYLOAD_FIELDS
from tidemark.sources.batch_table import BatchTable
from tidemark.sources.shard_list import ShardList
from tidemark.sources.stores import open_cursor_table
from tidemark.sources.tables import read_table
from tidemark.workspace import generate_temp_path


def topic_query_select(
    spark: SparkSession,
    data_dir: str,
    query: Column | str | None = None,
    fields: Sequence[str] | str = "id,file_name,message,tags",
) -> DataFrame:
    """Filter the entire feed by ``query`` and select ``fields``. The default query matches production issues."""
    query = _production_issue_filter() if query is None else query
    return select_topic_fields(
        apply_topic_filter(read_table(spark, data_dir, "doc_changes"), query), fields
    )


def changes_since(
    spark: SparkSession,
    data_dir: str,
    topic_id: str = "archive_all",
    fields: Sequence[str] | str = PAYLOAD_FIELDS,
) -> DataFrame:
    """Return the deduplicated changes after a topic's cursors, without advancing the cursors."""
    changes_df = select_topic_fields(read_table(spark, data_dir, "doc_changes"), fields)
    return cursors.changes_since(
        changes_df, read_table(spark, data_dir, "topic_cursors"), topic_id
    ).distinct()


def topic_poll_cycle(
    spark: SparkSession,
    data_dir: str,
    topic_id: str = "info_lines",
    query: Column | str = "severity = 'INFO'",
    fields: Sequence[str] | str = PAYLOAD_FIELDS,
    page_size: int = cursors.PAGE_SIZE,
    shards: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Poll a topic once: write the next page of each shard, then commit the new cursors."""
    output = output or generate_temp_path(spark, "poll")
    changes_df = read_table(spark, data_dir, "doc_changes")
    page_df = polling.poll_topic(
        changes_df,
        Topic(topic_id, query, fields),
        _init_cursor_table(spark, data_dir, output),
        f"{output}/pages",
        page_size,
        shards=shards or _list_shards(changes_df, output),
    )
    # Each window partition holds at most one page of rows.
    return page_df.drop("topic_id").withColumn(
        "new_cursor", F.max("doc_version").over(Window.partitionBy("shard"))
    )


def topic_drain_pages(
    spark: SparkSession,
    data_dir: str,
    topic_id: str = "tracker_main",
    query: Column | str = MATCH_ALL,
    fields: Sequence[str] | str = PAYLOAD_FIELDS,
    page_size: int = cursors.PAGE_SIZE,
    output: str | None = None,
) -> DataFrame:
    """Drain a topic's backlog page by page, commit its cursors, and return a summary of each poll."""
    output = output or generate_temp_path(spark, "drain")
    delivered_df = polling.drain_topic(
        read_table(spark, data_dir, "doc_changes"),
        Topic(topic_id, query, fields),
        _init_cursor_table(spark, data_dir, output),
        f"{output}/drained",
        page_size,
    )
    return polling.summarize_polls(delivered_df)


def advance_cursors(
    spark: SparkSession,
    data_dir: str,
    page_size: int = cursors.PAGE_SIZE,
    output: str | None = None,
) -> DataFrame:
    """Poll all topics once and commit the new cursor for each topic and shard."""
    output = output or generate_temp_path(spark, "advance")
    changes_df = read_table(spark, data_dir, "doc_changes")
    topics_df = read_table(spark, data_dir, "topics")
    cursor_table = _init_cursor_table(spark, data_dir, output)
    return polling.poll_all_topics(
        changes_df,
        topics_df,
        cursor_table,
        page_size,
        shards=_list_shards(changes_df, output),
    )


def topic_backlog(
    spark: SparkSession, data_dir: str, page_size: int = cursors.PAGE_SIZE
) -> DataFrame:
    """Compute consumer lag per topic and shard, as the number of pending changes and polls."""
    return cursors.backlog(*_read_feed_topics_and_cursors(spark, data_dir), page_size)


def topic_rewind(
    spark: SparkSession,
    data_dir: str,
    since: str = "2024-01-10 00:00:00",
    output: str | None = None,
) -> DataFrame:
    """Rewind all cursors so that every change indexed since the given timestamp is redelivered."""
    since_ts = instant_literal(since)
    cursor_table = _init_cursor_table(
        spark, data_dir, output or generate_temp_path(spark, "rewind")
    )
    return polling.rewind_topics(
        read_table(spark, data_dir, "doc_changes"), cursor_table, since_ts
    )


def topic_overtaken_changes(
    spark: SparkSession, data_dir: str, poll_seconds: int = 10
) -> DataFrame:
    """List out-of-order changes in ``commit_feed`` that a poller misses because a higher version was indexed first."""
    changes_df = read_table(spark, data_dir, "commit_feed").select(
        "shard", "doc_version", "id", "indexed_at", "payload"
    )
    return find_missed_changes(changes_df, timedelta(seconds=poll_seconds))


def topic_cursor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cursors that are orphaned, missing or so far ahead that changes will be skipped."""
    return cursors.audit_cursors(*_read_feed_topics_and_cursors(spark, data_dir))


def topic_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per combination of matching topics, to find redundant topics and unmatched changes."""
    return compute_topic_coverage(
        read_table(spark, data_dir, "doc_changes"),
        read_table(spark, data_dir, "topics"),
    )


def feed_trim_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each shard's feed can be safely trimmed, and which topic blocks further trimming."""
    return cursors.compute_trim_points(*_read_feed_topics_and_cursors(spark, data_dir))


def _read_feed_topics_and_cursors(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, table)
        for table in ("doc_changes", "topics", "topic_cursors")
    ]


def _init_cursor_table(spark: SparkSession, data_dir: str, output: str) -> BatchTable:
    cursor_table = open_cursor_table(spark, f"{output}/cursors")
    cursor_table.load(read_table(spark, data_dir, "topic_cursors"))
    return cursor_table


def _list_shards(changes_df: DataFrame, output: str) -> list[str]:
    return ShardList(changes_df.sparkSession, f"{output}/shards").refresh(changes_df)


def _production_issue_filter() -> Column:
    """Build a predicate matching uploads, timeouts and server errors, excluding debug and staging records."""
    is_issue = (
        starts_with("file_name", "/logs/upload/")
        | contains("message", "timeout", ignore_case=True)
        | in_range("http.status", 500, 599)
    )
    return is_issue & ~is_in("severity", "DEBUG") & ~holds("tags", "staging")
