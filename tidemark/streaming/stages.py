"""Streaming consumers of writes to the replay tracker."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.stages import STAGES, is_done
from tidemark.operators import replay_writes
from tidemark.operators.latest import CHANGE_KEY
from tidemark.operators.replay import stage_pending
from tidemark.sources.batch_table import BatchTable, Upkeep
from tidemark.sources.day_folder import DayFolder
from tidemark.sources.stores import open_latest_record_table
from tidemark.streaming.subscription import Subscription
from tidemark.workspace import cached

ACKNOWLEDGEMENT_TIMEOUT = timedelta(hours=6)

# Increases with every write for a file, including late writes, so it identifies the latest stored row.
_REVISION_COLUMN = "writes_seen"

_QUEUE_SCHEMA = "id string, replay string, indexing string, persistence string, last_update_seq bigint"
_ACKNOWLEDGEMENT_SCHEMA = "shard string, doc_version bigint, file_name string, indexed_at timestamp_ntz, acknowledged_at timestamp_ntz"


class ReplayQueue:
    """A table of files pending replay, updated incrementally from stage results."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = open_latest_record_table(
            spark,
            path,
            f"{_QUEUE_SCHEMA}, {_REVISION_COLUMN} bigint",
            ["id"],
            [_REVISION_COLUMN],
        )

    def follow(
        self, tracker: DataFrame, writes: DataFrame, subscription: Subscription
    ) -> StreamingQuery:
        """Upsert the state of every file updated in a micro-batch. Completed files leave the queue.

        Both inputs are streams. The tracker is loaded into the state store once, so the cost of a
        batch depends on its writes and does not include a scan of the tracker.
        """
        file_states = (
            replay_writes.union_tracker_rows(tracker, writes)
            .groupBy("id")
            .agg(
                *[
                    replay_writes.last_write_value(column)
                    for column in ("replay", *STAGES)
                ],
                F.max("update_seq").alias("last_update_seq"),
                count("*").alias(_REVISION_COLUMN),
            )
        )
        return subscription.updates_to_table(file_states, self._table)

    def read(self) -> DataFrame:
        """Return the files currently pending replay."""
        return stage_pending(self._table.read()).drop(_REVISION_COLUMN)

    def compact(self) -> None:
        """Compact the queue into one folder, dropping files that are no longer pending."""
        self._table.rewrite(stage_pending)


class StageTimeoutMonitor:
    """Tracks the stage progress of registered files and reports overdue stages."""

    def __init__(self, spark: SparkSession, path: str):
        timestamp_columns = [
            "created_date",
            *[f"{stage}_done_at" for stage in STAGES],
            "last_written_at",
        ]
        schema = ", ".join(
            [
                "id string",
                *[f"{name} timestamp_ntz" for name in timestamp_columns],
                f"{_REVISION_COLUMN} bigint",
            ]
        )
        self._table = open_latest_record_table(
            spark, path, schema, ["id"], [_REVISION_COLUMN]
        )

    def follow(self, writes: DataFrame, subscription: Subscription) -> StreamingQuery:
        """Upsert the progress of every file updated in a micro-batch."""
        progress = replay_writes.compute_stage_progress(
            writes, count("*").alias(_REVISION_COLUMN)
        )
        return subscription.updates_to_table(progress, self._table)

    def overdue(self, timeout: timedelta = replay_writes.STAGE_TIMEOUT) -> DataFrame:
        """Return the stages that missed their deadline. A late write showing on-time completion retracts the result."""
        return replay_writes.find_overdue_stages(self._table.read(), timeout)

    def compact(self) -> None:
        """Compact the progress table into one folder."""
        self._table.compact()


class AcknowledgementTracker:
    """Tracks, for each change, when its file was next confirmed as persisted.

    A stream-stream join would pair every change of a busy file with every confirmation, and an
    outer join needs a watermark that drops late rows. Instead, both streams are stored partitioned by
    day, and each micro-batch is matched against events in the surrounding hours with an as-of join.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        timeout: timedelta = ACKNOWLEDGEMENT_TIMEOUT,
    ):
        self._within = timeout
        self._results = BatchTable(
            spark,
            f"{path}/results",
            _ACKNOWLEDGEMENT_SCHEMA,
            self._earliest,
            upkeep=Upkeep(),
        )
        self._events_path = f"{path}/events"

    def follow(
        self, feed: DataFrame, writes: DataFrame, subscription: Subscription
    ) -> StreamingQuery:
        """Match changes to confirmations, regardless of which arrives first."""
        changes = feed.select("file_name", col("indexed_at").alias("at"), *CHANGE_KEY)
        confirmations = (
            writes.filter(is_done("persistence"))
            .select("id", "written_at")
            .toDF("file_name", "at")
        )
        events = changes.unionByName(confirmations, allowMissingColumns=True)
        history = DayFolder(feed.sparkSession, self._events_path, events.schema, "at")

        def process_batch(new_events: DataFrame, batch_id: str) -> None:
            with cached(new_events):
                related_events = history.read_related(
                    new_events, ["file_name"], self._within
                )
                self._results.upsert(
                    self._affected(new_events, related_events), batch_id
                )
                history.append_new(new_events, events.columns)

        return subscription.to_handler(events, process_batch)

    def read(self) -> DataFrame:
        """Return one row per change, with a null ``acknowledged_at`` until it is confirmed."""
        return self._results.read()

    def compact(self) -> None:
        """Compact the results table into one folder."""
        self._results.compact()

    def _affected(self, new_events: DataFrame, related_events: DataFrame) -> DataFrame:
        """Return result rows for new changes, and for stored changes acknowledged by a new confirmation."""
        events = new_events.withColumn("is_new", lit(True)).unionByName(
            related_events.withColumn("is_new", lit(False))
        )
        matched = replay_writes.with_next_confirmation(events, carried=["is_new"])
        confirmed_at = col("confirmation.at")
        within_timeout = confirmed_at <= col("at") + lit(self._within)
        return matched.filter(
            col("is_new") | (within_timeout & col("confirmation.is_new"))
        ).select(
            *CHANGE_KEY,
            "file_name",
            col("at").alias("indexed_at"),
            when(within_timeout, confirmed_at).alias("acknowledged_at"),
        )

    @staticmethod
    def _earliest(results: DataFrame) -> DataFrame:
        earliest = F.min("acknowledged_at").alias("acknowledged_at")
        return results.groupBy(*CHANGE_KEY, "file_name", "indexed_at").agg(earliest)
