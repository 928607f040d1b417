"""Streaming aggregations of log activity: hourly counts, error bursts and sessions.

These consumers count rows, so they require a deduplicated feed, such as the output of ``drop_redeliveries``.
They set no watermark, so late data is never dropped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.log_lines import event_time, is_error, severity_class
from tidemark.functions.timestamps import floor_time, hour_start
from tidemark.operators.columns import with_computed_once
from tidemark.sources.batch_table import BatchTable, Upkeep
from tidemark.sources.stores import open_latest_record_table
from tidemark.streaming.subscription import Subscription

BURST_ERROR_THRESHOLD = 10
BURST_WINDOW = "10 minutes"
BURST_SLIDE = "5 minutes"
SESSION_GAP = timedelta(minutes=30)


def open_hourly_counts_table(spark: SparkSession, path: str) -> BatchTable:
    """Open the table of change counts per hour and severity. Counts only increase, so the highest is the latest."""
    schema = "hour_start timestamp_ntz, severity_class string, changes bigint"
    return open_latest_record_table(
        spark, path, schema, ["hour_start", "severity_class"], ["changes"]
    )


def count_by_event_time(
    changes: DataFrame, table: BatchTable, subscription: Subscription
) -> StreamingQuery:
    """Count changes per event-time hour and severity into the table from ``open_hourly_counts_table``."""
    events = with_computed_once(changes, "logged_at", event_time()).filter(
        col("logged_at").isNotNull()
    )
    grouped = events.groupBy(
        hour_start(col("logged_at")).alias("hour_start"),
        severity_class().alias("severity_class"),
    )
    return subscription.updates_to_table(
        grouped.agg(count("*").alias("changes")), table
    )


def open_burst_table(spark: SparkSession, path: str) -> BatchTable:
    """Open the table of burst alerts, one per file and window. A late error increments the alert's count."""
    schema = "file_name string, window_start timestamp_ntz, window_end timestamp_ntz, errors bigint"
    return open_latest_record_table(
        spark, path, schema, ["file_name", "window_start"], ["errors"]
    )


def filter_file_errors(changes: DataFrame) -> DataFrame:
    """Return the errors that have a file name, which are the input to burst detection."""
    return changes.filter(is_error() & col("file_name").isNotNull())


def alert_on_bursts(
    errors: DataFrame,
    table: BatchTable,
    subscription: Subscription,
    threshold: int = BURST_ERROR_THRESHOLD,
) -> StreamingQuery:
    """Write an alert as soon as a file reaches ``threshold`` errors in a sliding window.

    ``errors`` comes from ``filter_file_errors`` and ``table`` from ``open_burst_table``.
    """
    window = F.window("indexed_at", BURST_WINDOW, BURST_SLIDE)
    error_counts = errors.groupBy("file_name", window).agg(count("*").alias("errors"))
    alerts = error_counts.filter(col("errors") >= threshold).select(
        "file_name",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "errors",
    )
    return subscription.updates_to_table(alerts, table)


def open_session_table(
    spark: SparkSession, path: str, gap: timedelta = SESSION_GAP
) -> BatchTable:
    """Open the table of sessions per file. Its merge sums counts across batches, so it requires a single writer."""
    schema = "file_name string, session_start timestamp_ntz, session_end timestamp_ntz, changes bigint, errors bigint"
    return BatchTable(
        spark,
        path,
        schema,
        lambda sessions: merge_sessions(sessions, gap),
        upkeep=Upkeep(),
    )


def track_sessions(
    changes: DataFrame, table: BatchTable, subscription: Subscription
) -> StreamingQuery:
    """Upsert each change as a single-event session into the table from ``open_session_table``."""
    sessions = changes.filter(col("file_name").isNotNull()).select(
        "file_name",
        col("indexed_at").alias("session_start"),
        col("indexed_at").alias("session_end"),
        lit(1).alias("changes"),
        when(is_error(), 1).otherwise(0).alias("errors"),
    )
    return subscription.to_handler(sessions, table.upsert)


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each file's sessions that are at most ``gap`` apart.

    Sessions that start in the same ``gap``-sized time bucket always merge, so they are pre-aggregated
    before the shuffle. This limits skew: even the busiest file sends one row per bucket to the window function.
    """
    agg_exprs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("changes").alias("changes"),
        F.sum("errors").alias("errors"),
    ]
    buckets = sessions.groupBy(
        "file_name", floor_time(col("session_start"), gap).alias("step")
    ).agg(*agg_exprs)
    file_window = Window.partitionBy("file_name").orderBy("step")
    previous_end = F.max("session_end").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "after_silence", col("session_start") > previous_end + lit(gap)
    )
    numbered = flagged.withColumn(
        "session_no", count_if("after_silence").over(file_window)
    )
    return (
        numbered.groupBy("file_name", "session_no").agg(*agg_exprs).drop("session_no")
    )
