"""Replay tracker queries for finding log files that have an unfinished stage and must be reprocessed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    least,
    lit,
    lower,
    to_date,
    trim,
    when,
)

from tidemark.functions.numbers import ceil_divide
from tidemark.functions.stages import STAGES, is_done, is_pending, is_unfinished
from tidemark.functions.timestamps import instant_literal, parse_seconds
from tidemark.operators.joins import find_hot_keys, join_intervals, salted_lookup_join
from tidemark.operators.sequences import OrderedGroups

DISPATCH_BATCH_FILES = 500


def lookup_by_id(tracker: DataFrame, file_name: str) -> DataFrame:
    """Return the ``id`` and ``replay`` instruction of the file whose name matches exactly."""
    return tracker.filter(col("id") == file_name).select("id", "replay")


def is_created_between(start: str, end: str) -> Column:
    """Return a predicate for files created strictly between two UTC timestamp strings.

    Raises:
        ValueError: if either bound is not a valid timestamp.
    """
    created_date = col("created_date")
    return (created_date > instant_literal(start)) & (
        created_date < instant_literal(end)
    )


def filter_created_between(tracker: DataFrame, start: str, end: str) -> DataFrame:
    """Return the files that satisfy ``is_created_between``."""
    return tracker.filter(is_created_between(start, end))


def stage_pending(
    tracker: DataFrame, stages: Sequence[str] = STAGES, null_pending: bool = False
) -> DataFrame:
    """Return the files with an unfinished stage. Null flags count as unfinished if ``null_pending`` is true."""
    return tracker.filter(is_pending(stages, null_pending))


def find_replay_candidates(tracker: DataFrame, start: str, end: str) -> DataFrame:
    """Return the ``id`` and ``replay`` instruction of pending files created between ``start`` and ``end``."""
    return stage_pending(filter_created_between(tracker, start, end)).select(
        "id", "replay"
    )


def find_pending_stages(tracker: DataFrame) -> DataFrame:
    """Return the files with an unfinished or null stage flag; ``unset_only`` marks those that searches miss."""
    return stage_pending(tracker, null_pending=True).select(
        "id",
        "replay",
        *[
            is_unfinished(stage, null_pending=True).alias(f"{stage}_due")
            for stage in STAGES
        ],
        (~is_pending()).alias("unset_only"),
    )


def lookup_files(lookups_df: DataFrame, tracker: DataFrame) -> DataFrame:
    """Left-join lookup requests to the tracker on ``file_name``, adding ``is_found`` and ``replay``."""
    files_df = tracker.select(
        col("id").alias("file_name"), lit(True).alias("is_found"), "replay"
    )
    joined_df = salted_lookup_join(lookups_df, files_df, "file_name", "left")
    return joined_df.select(
        *lookups_df.columns, col("is_found").isNotNull().alias("is_found"), "replay"
    )


def find_near_matches(lookups_df: DataFrame, tracker: DataFrame) -> DataFrame:
    """Return the failed lookups that match a file when case and surrounding spaces are ignored.

    ``suggestion`` is the first matching file name in sort order, and ``candidates`` is the number of matches.
    """

    def normalize_name(column_name: str) -> Column:
        return lower(trim(column_name)).alias("folded")

    suggestions_df = tracker.groupBy(normalize_name("id")).agg(
        F.min("id").alias("suggestion"), count("*").alias("candidates")
    )
    unmatched_df = (
        lookup_files(lookups_df, tracker)
        .filter(~col("is_found"))
        .select(*lookups_df.columns, normalize_name("file_name"))
    )
    hot_keys = find_hot_keys(lookups_df.select(normalize_name("file_name")), "folded")
    return salted_lookup_join(
        unmatched_df, suggestions_df, "folded", hot=hot_keys
    ).drop("folded")


def validate_windows(windows_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split search requests into valid windows, with ``start`` and ``end``, and invalid ones, with a ``reason``."""
    parsed_df = windows_df.withColumns(
        {"start": parse_seconds(col("from_date")), "end": parse_seconds(col("to_date"))}
    )
    reason = when(col("start").isNull(), "bad_from_date").when(
        col("end").isNull(), "bad_to_date"
    )
    valid_df = parsed_df.filter(reason.isNull()).select("window_id", "start", "end")
    return valid_df, parsed_df.filter(reason.isNotNull()).select(
        *windows_df.columns, reason.alias("reason")
    )


def find_replay_candidates_by_window(
    tracker: DataFrame, windows_df: DataFrame
) -> DataFrame:
    """Compute ``find_replay_candidates`` for every valid window in a single pass over the tracker."""
    pending_df = stage_pending(tracker).select("id", "replay", "created_date")
    return join_intervals(
        pending_df, "created_date", windows_df, "start", "end"
    ).select("window_id", "id", "replay")


def find_documents_to_replay(documents_df: DataFrame, tracker: DataFrame) -> DataFrame:
    """Return the documents of pending files, with each file's ``replay`` instruction and the stages to rerun."""
    redo_flags = {f"redo_{stage}": is_unfinished(stage) for stage in STAGES}
    pending_df = (
        stage_pending(tracker)
        .withColumns(redo_flags)
        .select(col("id").alias("file_name"), "replay", *redo_flags)
    )
    return salted_lookup_join(documents_df, pending_df, "file_name").select(
        *documents_df.columns, "replay", *redo_flags
    )


def assign_dispatch_batches(
    tracker: DataFrame, batch_size: int = DISPATCH_BATCH_FILES
) -> DataFrame:
    """Assign queue positions and batch numbers to pending files, ordered oldest first with null dates last."""
    pending_df = stage_pending(tracker).select(
        "id", "replay", "created_date", isnull("created_date").alias("undated")
    )
    queue_df = (
        OrderedGroups(pending_df, None, ["undated", "created_date", "id"])
        .with_position("queue_no")
        .rows
    )
    return queue_df.withColumn(
        "batch_no", ceil_divide(col("queue_no"), batch_size)
    ).drop("undated")


def summarize_backlog_by_day(tracker: DataFrame) -> DataFrame:
    """Count files pending in each stage and files with unclear status by creation day, with a running pending total."""
    daily_df = (
        tracker.filter(col("created_date").isNotNull())
        .groupBy(to_date("created_date").alias("created_day"))
        .agg(
            count("*").alias("files"),
            *[
                count_if(is_unfinished(stage)).alias(f"{stage}_pending")
                for stage in STAGES
            ],
            count_if(is_pending()).alias("pending"),
            count_if(~is_pending() & ~_all_stages_done()).alias("unclear"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    return daily_df.withColumn(
        "pending_so_far", F.sum("pending").over(Window.orderBy("created_day"))
    )


def audit_flags(tracker: DataFrame, documents_df: DataFrame) -> DataFrame:
    """Return the files that are missing from the tracker or whose indexing flag is inconsistent with the collection."""
    document_counts_df = (
        documents_df.filter(col("file_name").isNotNull())
        .groupBy("file_name")
        .agg(count("*").alias("documents"))
    )
    flags_df = tracker.select(
        col("id").alias("file_name"), "indexing", lit(True).alias("is_tracked")
    )
    finding = (
        when(col("is_tracked").isNull(), "untracked")
        .when(is_done("indexing") & col("documents").isNull(), "done_but_absent")
        .when(
            is_unfinished("indexing") & col("documents").isNotNull(),
            "pending_but_present",
        )
    )
    audit_df = flags_df.join(document_counts_df, "file_name", "full").select(
        "file_name",
        finding.alias("finding"),
        "indexing",
        coalesce("documents", lit(0)).alias("documents"),
    )
    return audit_df.filter(col("finding").isNotNull())


def _all_stages_done() -> Column:
    return least(*[is_done(stage) for stage in STAGES])
