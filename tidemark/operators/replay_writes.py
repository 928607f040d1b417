"""Writes to the replay tracker. Each write is a partial update: null columns keep their existing values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tidemark.functions.stages import STAGES, is_done, is_pending, is_unfinished
from tidemark.functions.timestamps import epoch_micros, hour_start, micros_between
from tidemark.operators.latest import latest_value
from tidemark.operators.sequences import OrderedGroups

VALUE_COLUMNS = ("replay", "created_date", *STAGES)
STAGE_TIMEOUT = timedelta(hours=6)


def union_tracker_rows(tracker: DataFrame, writes: DataFrame) -> DataFrame:
    """Union the writes with the tracker rows, which have a null ``update_seq`` and therefore sort first."""
    return writes.unionByName(tracker, allowMissingColumns=True)


def with_column_sequences(writes: DataFrame) -> DataFrame:
    """Add a ``<column>_seq`` sequence number per value column, so that writes can be merged in any order."""
    seq_cols = {
        f"{column}_seq": when(col(column).isNotNull(), col("update_seq"))
        for column in VALUE_COLUMNS
    }
    return writes.withColumns(seq_cols).select("id", *VALUE_COLUMNS, *seq_cols)


def merge_stamped(rows: DataFrame) -> DataFrame:
    """Merge to one row per file, keeping each column's latest non-null value and its sequence number."""
    return rows.groupBy("id").agg(
        *[last_write_value(column, f"{column}_seq") for column in VALUE_COLUMNS],
        *[F.max(f"{column}_seq").alias(f"{column}_seq") for column in VALUE_COLUMNS],
    )


def last_write_value(column: str, seq_column: str = "update_seq") -> Column:
    """Aggregate a column to its non-null value with the highest sequence number.

    Null sequence numbers rank lowest. Ties go to the greatest value, so a done flag overrides an unfinished one.
    """
    return latest_value(column, struct(seq_column, column)).alias(column)


def compute_stage_progress(writes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each file's first registration time, first completion time per stage, and latest write time."""
    return writes.groupBy("id").agg(
        F.min("created_date").alias("created_date"),
        *[
            F.min(when(is_done(stage), col("written_at"))).alias(f"{stage}_done_at")
            for stage in STAGES
        ],
        F.max("written_at").alias("last_written_at"),
        *extra_aggs,
    )


def compute_stage_durations(writes: DataFrame) -> DataFrame:
    """Return the time to completion and the failure count for each registered file and stage."""
    is_result = col("created_date").isNull()
    failure_counts = [
        count_if(is_result & is_unfinished(stage)).alias(f"{stage}_failures")
        for stage in STAGES
    ]
    progress = compute_stage_progress(writes.drop("replay").distinct(), *failure_counts)
    return _unpivot_stages(progress, "done_at", "failures").select(
        "id",
        "stage",
        "created_date",
        "done_at",
        micros_between(col("created_date"), col("done_at")).alias("duration_us"),
        "failures",
    )


def find_overdue_stages(
    progress: DataFrame, timeout: timedelta = STAGE_TIMEOUT
) -> DataFrame:
    """Return the stages in the output of ``compute_stage_progress`` that missed their deadline.

    The latest write time is used as the current time.
    """
    as_of_time = progress.agg(F.max("last_written_at")).scalar()
    deadline = col("deadline")
    done_at = col("done_at")
    stages = _unpivot_stages(progress, "done_at").withColumn(
        "deadline", col("created_date") + lit(timeout)
    )
    return stages.filter(
        (deadline < as_of_time) & (done_at.isNull() | (done_at > deadline))
    ).select("id", "stage", "deadline", "done_at")


def build_backlog_timeline(tracker: DataFrame, writes: DataFrame) -> DataFrame:
    """For each hour with writes, count the files opened, closed, and still pending at the end of the hour."""
    events = union_tracker_rows(
        tracker.select("id", *STAGES),
        writes.select("id", "update_seq", "written_at", *STAGES),
    )
    ordered_events = OrderedGroups(events, "id", ["update_seq"], drop_copies=True)
    for stage in STAGES:
        ordered_events = ordered_events.with_last_known(stage, f"old_{stage}")
    forward_filled = ordered_events.rows.withColumns(
        {stage: coalesce(stage, f"old_{stage}") for stage in STAGES}
    )

    was_pending = is_pending([f"old_{stage}" for stage in STAGES])
    hourly = forward_filled.groupBy(
        hour_start(col("written_at")).alias("hour_start")
    ).agg(
        count("*").alias("writes"),
        count_if(is_pending() & ~was_pending).alias("opened"),
        count_if(was_pending & ~is_pending()).alias("closed"),
    )
    # The unpartitioned window only processes one row per hour. Tracker rows have a null hour, so they sort first
    # and provide the initial backlog.
    backlog = F.sum(col("opened") - col("closed")).over(Window.orderBy("hour_start"))
    return hourly.withColumn("backlog", backlog).filter(col("hour_start").isNotNull())


def with_next_confirmation(events: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """As-of join each change to the first confirmation of its file at or after the change's timestamp.

    ``events`` contains both changes and confirmations, keyed by ``file_name`` and ``at``; confirmations
    have a null ``shard``. Returns the changes with a ``confirmation`` struct of ``at`` and the ``carried``
    columns. Matching takes a single pass in descending time order, which avoids generating candidate pairs.
    """
    is_confirmation = col("shard").isNull()
    tagged = events.withColumns(
        {
            "_age": -epoch_micros(col("at")),
            "_confirmation": when(is_confirmation, struct("at", *carried)),
        }
    )
    # On equal timestamps, the null shard sorts the confirmation first, which makes the match inclusive.
    newest_first = OrderedGroups(
        tagged,
        "file_name",
        ["_age", "shard", "doc_version", *carried],
        drop_copies=True,
    )
    matched = newest_first.with_last_known("_confirmation", "confirmation").rows
    return matched.filter(~is_confirmation).drop("_age", "_confirmation")


def _unpivot_stages(progress: DataFrame, *measures: str) -> DataFrame:
    """Unpivot the ``<stage>_<measure>`` columns into ``<measure>``, with one row per registered file and stage."""
    stage_structs = [
        struct(
            lit(stage).alias("stage"),
            *[col(f"{stage}_{measure}").alias(measure) for measure in measures],
        )
        for stage in STAGES
    ]
    return progress.filter(col("created_date").isNotNull()).select(
        "id", "created_date", inline(array(*stage_structs))
    )
