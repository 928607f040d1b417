"""Jobs on the state of each log file (``replay_tracker``) and subsequent updates to it (``replay_updates``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.batch.replaying import run_replay
from tidemark.operators import replay, replay_writes
from tidemark.operators.tracker import PAYLOAD_FIELDS
from tidemark.sources.stores import StoredReplayTracker, scan_tracker
from tidemark.sources.tables import read_table, register_table
from tidemark.workspace import generate_temp_path, write_table


def file_lookup(
    spark: SparkSession,
    data_dir: str,
    file_name: str = "/logs/gateway/edge-00/access.log",
    table: str | None = None,
) -> DataFrame:
    """Look up a file's replay instruction in a tracker table registered in the catalog."""
    return replay.lookup_by_id(
        _read_tracker_from_catalog(spark, data_dir, table), file_name
    )


def replay_search(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-05 10:00:00",
    end: str = "2024-01-20 10:00:00",
    table: str | None = None,
) -> DataFrame:
    """Find files created strictly between ``start`` and ``end`` whose indexing or persistence is pending."""
    return replay.find_replay_candidates(
        _read_tracker_from_catalog(spark, data_dir, table), start, end
    )


def replay_run(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-05 10:00:00",
    end: str = "2024-01-20 10:00:00",
    table: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Replay the documents of pending files in a date range and mark their stages complete in a tracker copy."""
    output = output or generate_temp_path(spark, "replay")
    tracker = StoredReplayTracker(spark, f"{output}/tracker")
    tracker.load(_read_tracker_from_catalog(spark, data_dir, table))
    return run_replay(
        tracker, read_table(spark, data_dir, "log_docs"), start, end, output
    )


def file_lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all requests in ``file_lookups`` in a single batch."""
    lookups_df = read_table(spark, data_dir, "file_lookups").select(
        "lookup_id", "file_name"
    )
    return replay.lookup_files(lookups_df, _read_replay_tracker(spark, data_dir))


def file_lookup_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest matches for failed lookups that differ from a file name only in case or surrounding whitespace."""
    lookups_df = read_table(spark, data_dir, "file_lookups").select(
        "lookup_id", "file_name"
    )
    return replay.find_near_matches(lookups_df, _read_replay_tracker(spark, data_dir))


def replay_search_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all searches in ``replay_windows`` in a single batch, writing those with unparseable bounds to ``output``."""
    valid_df, invalid_df = replay.validate_windows(
        read_table(spark, data_dir, "replay_windows")
    )
    invalid_df.write.parquet(output or generate_temp_path(spark, "rejected-windows"))
    return replay.find_replay_candidates_by_window(
        _read_replay_tracker(spark, data_dir), valid_df
    )


def replay_unfinished_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file with an incomplete or unset stage, along with the stages that need to run."""
    return replay.find_pending_stages(_read_replay_tracker(spark, data_dir))


def replay_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents of all pending files to a directory for replay."""
    documents_df = read_table(spark, data_dir, "log_docs").select(*PAYLOAD_FIELDS)
    pending_df = replay.find_documents_to_replay(
        documents_df, _read_replay_tracker(spark, data_dir)
    )
    return write_table(pending_df, output or generate_temp_path(spark, "replay"))


def replay_dispatch_batches(
    spark: SparkSession, data_dir: str, batch_size: int = replay.DISPATCH_BATCH_FILES
) -> DataFrame:
    """Assign pending files, oldest first, to numbered batches for the replay workers."""
    return replay.assign_dispatch_batches(
        _read_replay_tracker(spark, data_dir), batch_size
    )


def replay_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending files by creation date and stage, with a running total."""
    return replay.summarize_backlog_by_day(_read_replay_tracker(spark, data_dir))


def replay_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the tracker's indexing flags against the documents in the collection."""
    return replay.audit_flags(
        _read_replay_tracker(spark, data_dir), read_table(spark, data_dir, "log_docs")
    )


def replay_updates_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the queued updates to a stored copy of the replay tracker as column-level upserts."""
    tracker = StoredReplayTracker(
        spark, output or generate_temp_path(spark, "replay-tracker")
    )
    tracker.load(_read_replay_tracker(spark, data_dir))
    tracker.upsert(read_table(spark, data_dir, "replay_updates"))
    return tracker.read()


def replay_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration and failure count of each stage for newly registered files."""
    return replay_writes.compute_stage_durations(
        read_table(spark, data_dir, "replay_updates")
    )


def replay_backlog_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly timeline of the pending file count as updates are applied."""
    return replay_writes.build_backlog_timeline(
        _read_replay_tracker(spark, data_dir),
        read_table(spark, data_dir, "replay_updates"),
    )


def _read_replay_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "replay_tracker")


def _read_tracker_from_catalog(
    spark: SparkSession, data_dir: str, table: str | None
) -> DataFrame:
    return scan_tracker(
        spark, table or register_table(spark, data_dir, "replay_tracker")
    )
