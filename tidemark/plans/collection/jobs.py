"""Jobs on the collection snapshot (``log_docs``) and its change feed (``doc_changes``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.log_lines import SNAPSHOT_FIELDS
from tidemark.functions.timestamps import instant_literal
from tidemark.operators import collection, history
from tidemark.operators.latest import CHANGE_KEY
from tidemark.sources.collection import (
    export_json_lines,
    scan_collection,
    scan_collection_fields,
)
from tidemark.sources.tables import read_table, get_table_source
from tidemark.workspace import generate_temp_path, write_table


def collection_snapshot(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = SNAPSHOT_FIELDS
) -> DataFrame:
    """Load each document's file name, message and timestamp, and print the schema and 20 rows."""
    snapshot_df = scan_collection_fields(
        spark, get_table_source(data_dir, "log_docs"), fields
    )
    collection.show_table(snapshot_df)
    return snapshot_df


def collection_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the collection as JSON Lines and read it back, preserving all fields."""
    export_source = export_json_lines(
        read_table(spark, data_dir, "log_docs"),
        output or generate_temp_path(spark, "export"),
    )
    return scan_collection(spark, export_source)


def describe_schema(
    spark: SparkSession, data_dir: str, table: str = "log_docs"
) -> DataFrame:
    """List the collection's columns with their data types and non-null counts."""
    return collection.describe_schema(read_table(spark, data_dir, table))


def collection_preview(
    spark: SparkSession, data_dir: str, num_rows: int = collection.PREVIEW_ROWS
) -> DataFrame:
    """Return a deterministic preview of the documents with the lowest versions."""
    documents_df = read_table(spark, data_dir, "log_docs").select(
        "id", "doc_version", *SNAPSHOT_FIELDS
    )
    return collection.preview(documents_df, ["doc_version", "id"], num_rows)


def snapshot_union(
    spark: SparkSession,
    data_dir: str,
    snapshot_fields: Sequence[str] = SNAPSHOT_FIELDS,
    feed_fields: Sequence[str] = ("severity", "message", "id", "file_name"),
) -> DataFrame:
    """Union the snapshot and the change feed by column name, allowing their schemas to differ."""
    union_df = collection.union_with_snapshot(
        read_table(spark, data_dir, "log_docs").select(*snapshot_fields),
        read_table(spark, data_dir, "doc_changes").select(*feed_fields),
    )
    return union_df.select(
        "origin", *snapshot_fields, *sorted(set(feed_fields) - set(snapshot_fields))
    )


def collection_current_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest version of each document across the snapshot and the change feed."""
    snapshot_df = read_table(spark, data_dir, "log_docs")
    changes_df = read_table(spark, data_dir, "doc_changes")
    return write_table(
        collection.current_state(snapshot_df, changes_df),
        output or generate_temp_path(spark, "current-state"),
    )


def collection_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2024-01-15 00:00:00",
    fields: Sequence[str] = (*SNAPSHOT_FIELDS, "severity"),
) -> DataFrame:
    """Build a point-in-time view of the collection from the records indexed at or before ``as_of``."""
    columns = ["id", "doc_version", "shard", "indexed_at", *fields]
    snapshot_df, changes_df = (
        read_table(spark, data_dir, table).select(*columns)
        for table in ("log_docs", "doc_changes")
    )
    return collection.state_as_of(snapshot_df, changes_df, instant_literal(as_of))


def document_version_history(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = ("message", "time_stamp", "severity"),
    output: str | None = None,
) -> DataFrame:
    """Write an SCD Type 2 history table with the validity interval of each document version."""
    history_df = history.build_version_history(
        read_table(spark, data_dir, "doc_changes"), fields
    )
    return write_table(history_df, output or generate_temp_path(spark, "history"))


def document_field_changes(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = history.COMPARED_FIELDS
) -> DataFrame:
    """List the fields changed by each update, with their old and new values."""
    return history.compute_field_changes(
        read_table(spark, data_dir, "doc_changes"), fields
    )


def snapshot_feed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the snapshot with the change feed per document to find changes missing from either."""
    return collection.reconcile(
        read_table(spark, data_dir, "log_docs"),
        read_table(spark, data_dir, "doc_changes"),
    )


def detect_deleted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer deletes from documents in the feed but not in the snapshot, since the feed has no delete events."""
    changes_df = read_table(spark, data_dir, "doc_changes").select(
        "id", *CHANGE_KEY, "file_name", "time_stamp"
    )
    return collection.find_deleted_documents(
        read_table(spark, data_dir, "log_docs"), changes_df
    )


def file_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each log file: document count, error count, active time range and latest message."""
    return collection.summarize_file_activity(read_table(spark, data_dir, "log_docs"))


def message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group messages by their first line, with numbers and IDs masked, to help define topic queries."""
    return collection.count_message_patterns(read_table(spark, data_dir, "log_docs"))


def fatal_message_context(
    spark: SparkSession, data_dir: str, context_lines: int = 3
) -> DataFrame:
    """Return the log lines immediately preceding each fatal line in the same file."""
    return collection.get_fatal_context(
        read_table(spark, data_dir, "log_docs"), context_lines
    )
