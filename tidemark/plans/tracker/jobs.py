"""Jobs on the payload tracker. Jobs that modify it operate on a copy of ``tracker_rows`` in ``output``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidemark.batch import maintenance
from tidemark.functions.timestamps import instant_literal
from tidemark.operators import tracker
from tidemark.operators.collection import current_state
from tidemark.sources.batch_table import BatchTable
from tidemark.sources.stores import scan_tracker, open_tracker_table
from tidemark.sources.tables import read_table, register_table
from tidemark.workspace import generate_temp_path


def tracker_batch_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the tracker from the snapshot and report whether each key was inserted, replaced or kept."""
    table = _copy_tracker_table(
        spark, data_dir, output or generate_temp_path(spark, "backfill")
    )
    return maintenance.backfill(table, read_table(spark, data_dir, "log_docs"))


def tracker_scan_documents(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Read a tracker table from the catalog and parse its payloads into document columns."""
    return tracker.parse_tracker_payloads(
        scan_tracker(spark, table or register_table(spark, data_dir, "tracker_rows"))
    )


def tracker_lost_writes(
    spark: SparkSession,
    data_dir: str,
    topic_id: str = "tracker_main",
    output: str | None = None,
) -> DataFrame:
    """Find and repair lost writes: changes that a topic has consumed but that never reached the tracker."""
    lost_writes_df = maintenance.repair_lost_writes(
        _copy_tracker_table(
            spark, data_dir, output or generate_temp_path(spark, "repair")
        ),
        read_table(spark, data_dir, "doc_changes"),
        read_table(spark, data_dir, "topic_cursors"),
        topic_id,
    )
    expected_version = col("doc_version").alias("expected_version")
    return lost_writes_df.select(
        "row_key", "problem", "id", "shard", expected_version, "stored_version"
    )


def tracker_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List documents overwritten in the tracker by another document with the same timestamp string."""
    return tracker.find_overwritten_documents(
        read_table(spark, data_dir, "doc_changes")
    )


def tracker_collision_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents that share timestamp strings, so each can be repaired as a unit."""
    return tracker.find_collision_groups(read_table(spark, data_dir, "doc_changes"))


def tracker_key_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps stored more than once in the tracker under differently formatted keys."""
    return tracker.find_key_variants(read_table(spark, data_dir, "tracker_rows"))


def tracker_rekey_by_document(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a new tracker keyed by document ID. Rows without an ID are written to ``quarantine``."""
    output = output or generate_temp_path(spark, "rekeyed")
    tracker_df = read_table(spark, data_dir, "tracker_rows")
    return maintenance.migrate_to_document_keys(
        tracker_df, f"{output}/tracker", f"{output}/quarantine"
    )


def tracker_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feed as one tracker batch per day, then compact the batches into one row per key."""
    changes_df = read_table(spark, data_dir, "doc_changes")
    table = maintenance.write_daily_batches(
        changes_df, output or generate_temp_path(spark, "daily-tracker")
    )
    table.compact()
    return table.read()


def tracker_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2024-01-05 00:00:00",
    output: str | None = None,
) -> DataFrame:
    """Move rows older than the cutoff to ``archive``. Rows whose key is not a valid timestamp are retained."""
    cutoff_ts = instant_literal(cutoff)
    output = output or generate_temp_path(spark, "retention")
    tracker_table = _copy_tracker_table(spark, data_dir, output)
    archive_table = open_tracker_table(spark, f"{output}/archive")
    maintenance.archive_expired(tracker_table, archive_table, cutoff_ts)
    archived_df = archive_table.read().withColumn("fate", lit("archived"))
    retained_df = tracker_table.read().withColumn(
        "fate", tracker.retention_status(cutoff_ts)
    )
    return archived_df.unionByName(retained_df).select(*tracker.TRACKER_COLUMNS, "fate")


def tracker_stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale tracker rows whose document has since been rekeyed, updated or deleted."""
    columns = ["id", "doc_version", "shard", "time_stamp"]
    snapshot_df, changes_df = (
        read_table(spark, data_dir, table).select(*columns)
        for table in ("log_docs", "doc_changes")
    )
    return tracker.find_stale_rows(
        read_table(spark, data_dir, "tracker_rows"),
        current_state(snapshot_df, changes_df),
    )


def raw_tracker_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys where a late-arriving record in the raw feed overwrites a higher version."""
    return tracker.find_out_of_order_keys(read_table(spark, data_dir, "raw_feed"))


def _copy_tracker_table(spark: SparkSession, data_dir: str, output: str) -> BatchTable:
    table = open_tracker_table(spark, f"{output}/tracker")
    table.load(
        tracker.prepare_existing_rows(read_table(spark, data_dir, "tracker_rows"))
    )
    return table
