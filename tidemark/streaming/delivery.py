"""File sinks for the change feed, and readers for their output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, to_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.operators.collection import changes_since_snapshot
from tidemark.operators.cursors import get_pending_changes
from tidemark.operators.documents import MEMBER_NAMES, document_to_json
from tidemark.operators.latest import CHANGE_KEY
from tidemark.operators.topics import (
    Topic,
    mask_unlisted_fields,
    filter_after_start_version,
    with_field_flags,
)
from tidemark.sources.batch_table import BatchTable
from tidemark.sources.day_folder import DayFolder
from tidemark.streaming.subscription import Subscription

ARCHIVE_FIELDS = ("id", "doc_version", "shard", "file_name", "message", "time_stamp")
FAN_OUT_FIELDS = ("id", "file_name", "message", "time_stamp", "severity", "host")


def deliver_topic(
    feed: DataFrame,
    topic: Topic,
    root: str,
    checkpoint_root: str,
    poll_seconds: int | None = None,
) -> StreamingQuery:
    """Append the topic's changes to ``<root>/<topic id>``, resuming from its checkpoint."""
    subscription = Subscription(topic.topic_id, checkpoint_root, poll_seconds)
    return subscription.to_files(
        topic.select(filter_after_start_version(feed)), f"{root}/{topic.topic_id}"
    )


def read_topic(
    spark: SparkSession, root: str, topic_id: str, schema: StructType | str
) -> DataFrame:
    """Read the rows that ``deliver_topic`` has committed for a topic."""
    return spark.read.schema(schema).parquet(f"{root}/{topic_id}")


def json_lines_sink(
    feed: DataFrame,
    path: str | None,
    subscription: Subscription,
    fields: Sequence[str] = ARCHIVE_FIELDS,
) -> StreamingQuery:
    """Write the feed as JSON Lines partitioned by day, or to the console if no path is given."""
    lines = feed.select(
        document_to_json(fields).alias("json_line"),
        to_date("indexed_at").alias("archive_day"),
    )
    return (
        subscription.to_files(lines, path, "text", ["archive_day"])
        if path
        else subscription.to_console(lines)
    )


def read_json_archive(
    spark: SparkSession, path: str, column_types: dict[str, str]
) -> DataFrame:
    """Read the lines committed by ``json_lines_sink`` and parse the columns in ``column_types`` (name to type)."""
    lines = spark.read.text(path).withColumnRenamed("value", "json_line")
    archive_day = col("archive_day") if "archive_day" in lines.columns else lit(None)
    json_schema = ", ".join(
        f"`{MEMBER_NAMES.get(name, name)}` {data_type}"
        for name, data_type in column_types.items()
    )
    parsed = lines.withColumn(
        "document", from_json("json_line", json_schema, {"mode": "FAILFAST"})
    )
    columns = [
        col("document")[MEMBER_NAMES.get(name, name)].alias(name)
        for name in column_types
    ]
    return parsed.select(
        archive_day.cast("date").alias("archive_day"), *columns, "json_line"
    )


def fan_out(
    feed: DataFrame,
    topics: DataFrame,
    cursors: DataFrame,
    path: str,
    subscription: Subscription,
    fields: Sequence[str] = FAN_OUT_FIELDS,
) -> StreamingQuery:
    """Write every topic to its own partition, ``<path>/topic=<topic id>``, from a single read of the feed.

    Each topic receives the matching records after its cursors, with the fields it does not list masked.
    """
    pending = mask_unlisted_fields(
        get_pending_changes(feed, with_field_flags(topics, fields), cursors), fields
    )
    return subscription.to_files(
        pending.withColumn("topic", col("topic_id")), path, partition_by=["topic"]
    )


def read_fan_out(
    feed: DataFrame, path: str, fields: Sequence[str] = FAN_OUT_FIELDS
) -> DataFrame:
    """Read the rows that ``fan_out`` has committed for all topics of ``feed``."""
    schema = f"topic_id string, {feed.select(*CHANGE_KEY, *fields).schema.toDDL()}, topic string"
    return feed.sparkSession.read.schema(schema).parquet(path).drop("topic")


def snapshot_then_follow(
    snapshot: DataFrame, feed: DataFrame, sink: BatchTable, subscription: Subscription
) -> StreamingQuery:
    """Write the snapshot once, then stream the changes it does not include, tagging each row with its ``origin``.

    Changes are compared with the stored copy of the snapshot, so a restart stays correct even if
    the source collection has changed since.
    """
    sorted_snapshot = snapshot.repartitionByRange("id").sortWithinPartitions("id")
    stored_snapshot = sink.append(
        sorted_snapshot.withColumn("origin", lit("snapshot")), "snapshot"
    )
    fields = [name for name in sink.schema.names if name != "origin"]
    return subscription.to_handler(
        feed.select(*fields),
        lambda changes, batch_id: sink.append(
            changes_since_snapshot(changes, stored_snapshot), batch_id
        ),
    )


def open_deduplicated_folder(feed: DataFrame, path: str) -> DayFolder:
    """Open the day-partitioned folder where ``drop_redeliveries`` stores the changes of ``feed``."""
    return DayFolder(feed.sparkSession, path, feed.schema, "indexed_at")


def drop_redeliveries(
    feed: DataFrame, folder: DayFolder, subscription: Subscription
) -> StreamingQuery:
    """Append each change to ``folder`` exactly once, so that ``folder.stream()`` is a deduplicated feed.

    Duplicates can arrive arbitrarily late, so ``dropDuplicates`` would keep every key in executor state
    indefinitely and shuffle all copies of a change to one task. This deduplicates against the folder instead.
    """
    return subscription.to_handler(
        feed, lambda changes, _: folder.append_new(changes, CHANGE_KEY)
    )
