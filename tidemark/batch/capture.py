"""Polling-based change data capture (CDC) for collections that are updated in place and have no change feed.

Each run reads the documents whose version is greater than the topic's cursor for their shard. Deletes and
intermediate versions overwritten between two runs are not captured.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set, lit, struct

from tidemark.operators.cursors import changes_since, compute_cursor_updates
from tidemark.operators.joins import salted_lookup_join
from tidemark.operators.latest import CHANGE_KEY
from tidemark.operators.topics import (
    Topic,
    select_topic_fields,
    apply_topic_filter,
    get_topic_folder,
)
from tidemark.operators.tracker import to_tracker_rows
from tidemark.session import validate_required_settings
from tidemark.sources.batch_table import BatchTable, Upkeep
from tidemark.sources.collection import Source, scan_collection
from tidemark.sources.stores import open_cursor_table, open_tracker

_RUN_COLUMN = "run"


@dataclass(frozen=True)
class CaptureSettings:
    """Configuration for a capture run. Settings without a default are required and validated on creation.

    Attributes:
        collection: The current state of the collection, with one row per document.
        query: The topic's filter condition; ``*`` matches every document.
        doc_fields: The fields to include in the payload; ``*`` for all.
        checkpoint_root: The root directory for the ``positions`` and ``log`` tables, with one folder per topic.
        topic_id: The topic's identifier under ``checkpoint_root``.
        tracker: The tracker's path, or its table name if ``database_url`` is set.
        database_url: The JDBC URL, if the tracker is stored in a database.
        shards: The shards to poll. By default, each run discovers new shards from the collection's shard column.
        upkeep: The compaction policy for the log, the cursor table and a file-based tracker.
    """

    collection: Source
    query: Column | str
    doc_fields: Sequence[str] | str
    checkpoint_root: str
    topic_id: str
    tracker: str
    database_url: str | None = None
    shards: Sequence[str] = ()
    upkeep: Upkeep = Upkeep()

    def __post_init__(self) -> None:
        validate_required_settings(self)


class ChangeCapture:
    """Captures a collection's changes for one topic.

    All state is persisted, so each run can use a new instance. Concurrent runs are not supported.
    """

    def __init__(self, spark: SparkSession, settings: CaptureSettings):
        topic_folder = get_topic_folder(settings.checkpoint_root, settings.topic_id)
        documents_df = scan_collection(spark, settings.collection)
        self._settings = settings
        self._fields = Topic(
            settings.topic_id, settings.query, settings.doc_fields
        ).payload_fields(documents_df)
        self._matches = select_topic_fields(
            apply_topic_filter(documents_df, settings.query),
            ["id", *self._fields, "time_stamp"],
        )
        log_schema = f"{self._matches.schema.toDDL()}, run_day date, run_no bigint"
        self.log = BatchTable(
            spark,
            f"{topic_folder}/log",
            log_schema,
            upkeep=settings.upkeep,
            skip_empty=True,
        )
        self.positions = open_cursor_table(
            spark, f"{topic_folder}/positions", settings.upkeep
        )
        self.tracker = open_tracker(
            spark, settings.tracker, settings.database_url, settings.upkeep
        )

    def run(self, run_day: date | None = None) -> DataFrame:
        """Deliver new changes from the snapshot taken when this instance was created, and return the logged rows.

        The log is written first, then the tracker is upserted from the log, and the cursors are committed last.
        An interrupted run is recovered from its log, so delivery is exactly-once even if the collection has since
        changed. A run with no new changes writes nothing. ``run_day`` defaults to the current UTC date.
        """
        last_committed_run = self.positions.last_number(_RUN_COLUMN)
        last_logged_run = self.log.last_number(_RUN_COLUMN)
        if last_logged_run > last_committed_run:
            self._finish(
                self.log.read().filter(col("run_no") > last_committed_run),
                last_logged_run,
            )

        run_no = max(last_committed_run, last_logged_run) + 1
        settings = self._settings
        new_changes_df = changes_since(
            self._matches, self.positions.read(), settings.topic_id, settings.shards
        )
        run_metadata = {
            "run_day": lit((run_day or datetime.now(UTC).date()).isoformat()),
            "run_no": lit(run_no),
        }
        batch_name = f"{_RUN_COLUMN}-{run_no}"
        delivered_df = self.log.append(
            new_changes_df.withColumns(run_metadata), batch_name
        )
        if self.log.holds(batch_name):
            self._finish(delivered_df, run_no)
        return delivered_df

    def _finish(self, delivered_df: DataFrame, run_no: int) -> None:
        # Run numbers reset with a new checkpoint, so they can't be used as tracker batch names.
        self.tracker.upsert(to_tracker_rows(delivered_df, self._fields))
        cursor_updates_df = compute_cursor_updates(
            delivered_df.select(
                lit(self._settings.topic_id).alias("topic_id"), *CHANGE_KEY
            )
        )
        self.positions.append(cursor_updates_df, f"{_RUN_COLUMN}-{run_no}")


def capture_changes(
    spark: SparkSession, settings: CaptureSettings, run_day: date | None = None
) -> DataFrame:
    """Run one capture from the persisted state and return the delivered changes."""
    return ChangeCapture(spark, settings).run(run_day)


def build_delivery_history(log_df: DataFrame, tracker_df: DataFrame) -> DataFrame:
    """Return the log with the flags ``is_new`` (a document's first delivery) and ``in_tracker`` (still in the tracker).

    Both flags are computed from key columns only and use the same join key, so the documents are shuffled only once.
    ``tracker_df`` only needs the ``doc_version`` and ``tie_break`` columns.
    """
    keys_df = log_df.select(*CHANGE_KEY, "id", "run_no")
    delivery_key = struct("id", "run_no")
    run_bounds_df = keys_df.groupBy("id").agg(
        F.min("run_no").alias("_first_run"), F.max("run_no").alias("_last_run")
    )
    multi_run_df = salted_lookup_join(
        keys_df, run_bounds_df.filter(col("_first_run") < col("_last_run")), "id"
    )
    later_runs_df = multi_run_df.filter(col("run_no") > col("_first_run"))
    updates_df = later_runs_df.groupBy(*CHANGE_KEY).agg(
        collect_set(delivery_key).alias("_updates")
    )
    tracker_keys_df = tracker_df.select(
        col("tie_break").alias("shard"), "doc_version", lit(True).alias("_held")
    )
    joined_df = log_df.join(updates_df, list(CHANGE_KEY), "left").join(
        tracker_keys_df, list(CHANGE_KEY), "left"
    )
    is_new = col("id").isNotNull() & ~array_contains(
        "_updates", delivery_key
    ).eqNullSafe(True)
    in_tracker = col("_held").isNotNull()
    return joined_df.select(
        *log_df.drop("run_no").columns,
        is_new.alias("is_new"),
        in_tracker.alias("in_tracker"),
    )
