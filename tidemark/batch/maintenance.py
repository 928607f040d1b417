"""Batch maintenance jobs for tracker tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from tidemark.operators import tracker
from tidemark.operators.documents import quarantine
from tidemark.operators.latest import CHANGE_KEY, latest_per_key
from tidemark.sources.batch_table import BatchTable
from tidemark.workspace import cached, materialize, write_table

DAILY_BATCH_SCHEMA = "row_key string, shard string, doc_version bigint, id string, message string, batch_day date, dropped_rows bigint"


def backfill(table: BatchTable, documents_df: DataFrame) -> DataFrame:
    """Upsert a full snapshot into the tracker and return the tracker with each key's ``outcome``."""
    existing_df = table.read()
    return tracker.upsert_with_outcomes(
        existing_df, table.upsert(tracker.to_tracker_rows(documents_df, tie_break="id"))
    )


def repair_lost_writes(
    table: BatchTable, changes_df: DataFrame, cursors_df: DataFrame, topic_id: str
) -> DataFrame:
    """Upsert and return the changes that the topic has consumed but that are missing from the tracker."""
    candidates_df = changes_df.select(*CHANGE_KEY, *tracker.PAYLOAD_FIELDS)
    missing_df = materialize(
        tracker.lost_writes(candidates_df, cursors_df, topic_id, table.read()),
        "lost-writes",
    )
    table.append(tracker.to_tracker_rows(missing_df))
    return missing_df


def archive_expired(table: BatchTable, archive: BatchTable, cutoff: Column) -> None:
    """Move rows whose key is a timestamp before ``cutoff`` from the tracker to the archive.

    Rows are deleted from the tracker only after they are written to the archive. Both tables use the same key,
    so a run that fails between the two steps is safe to retry.
    """
    is_expired = tracker.retention_status(cutoff) == "archived"

    def archive_and_remove(rows: DataFrame) -> DataFrame:
        archive.append(rows.filter(is_expired))
        return rows.filter(~is_expired)

    table.rewrite(archive_and_remove)


def migrate_to_document_keys(
    rows: DataFrame, output_path: str, rejected_path: str
) -> DataFrame:
    """Write a new tracker keyed by document id. Rows without an id are written to ``rejected_path``."""
    with cached(tracker.with_document_id(rows)) as with_id_df:
        with_id_df.filter(col("id").isNull()).drop("id").write.parquet(rejected_path)
        return write_table(tracker.rekey_by_document(with_id_df), output_path)


def write_daily_batches(changes_df: DataFrame, path: str) -> BatchTable:
    """Build a tracker of the feed's messages with one batch per day, containing that day's latest row per key.

    Reads and compactions deduplicate across batches and count each key's superseded rows in ``dropped_rows``.
    """
    daily_df = changes_df.select(
        tracker.row_key(),
        *CHANGE_KEY,
        "id",
        "message",
        to_date("indexed_at").alias("batch_day"),
    )
    table = BatchTable(
        changes_df.sparkSession, path, DAILY_BATCH_SCHEMA, _deduplicate_with_drop_count
    )
    table.append_batches(
        latest_per_key(daily_df, ["row_key", "batch_day"], dropped_rows=lit(0)),
        "batch_day",
    )
    return table


def split_by_key(
    keyed_df: DataFrame, accepted_path: str, rejected_path: str
) -> DataFrame:
    """Write records with and without a ``row_key`` to separate tables and return the union of the written tables."""
    with cached(keyed_df):
        accepted_df, rejected_df = quarantine(keyed_df)
        return write_table(accepted_df, accepted_path).unionByName(
            write_table(rejected_df, rejected_path)
        )


def _deduplicate_with_drop_count(rows: DataFrame) -> DataFrame:
    return latest_per_key(
        rows, ["row_key"], dropped_rows=F.sum(col("dropped_rows") + 1) - 1
    )
