"""Streaming jobs that process all available feed data in the data directory and return the stored results.

Checkpoints are stored in ``<output>/checkpoints``. Rerunning a job with the same ``output`` reads
only the files added since the last run. To consume a feed continuously, call the consumers in
``tidemark.streaming`` with a polling subscription.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tidemark.operators.latest import CHANGE_KEY
from tidemark.operators.topics import Topic, select_topic_fields
from tidemark.operators.tracker import (
    PAYLOAD_FIELDS,
    TRACKER_COLUMNS,
    prepare_existing_rows,
)
from tidemark.sources import database
from tidemark.sources.batch_table import BatchTable, Upkeep
from tidemark.sources.day_folder import DayFolder
from tidemark.sources.stores import open_raw_tracker_table, open_tracker_table
from tidemark.sources.tables import read_table, stream_table, get_table_source
from tidemark.streaming import activity, delivery, monitor, stages, tracking
from tidemark.streaming.evolution import EvolvingTable
from tidemark.streaming.registry import SchemaRegistry
from tidemark.streaming.subscription import Subscription, await_termination
from tidemark.workspace import generate_temp_path

# Maps each column stored by the monitor to its data type and field path in the inferred schema.
_MONITORED_FIELDS = {
    "id": ("string", ["id"]),
    "shard": ("string", ["shard"]),
    "doc_version": ("bigint", ["_version_"]),
    "file_name": ("string", ["file"]),
    "message": ("string", ["message"]),
    "time_stamp": ("string", ["timeStamp"]),
    "tags": ("array<string>", ["tags"]),
    "http_status": ("bigint", ["http", "status"]),
}


def topic_to_tracker(
    spark: SparkSession,
    data_dir: str,
    query: Column | str = "severity IN ('WARN', 'ERROR', 'FATAL')",
    fields: Sequence[str] | str = PAYLOAD_FIELDS,
    topic_id: str = "warnings_and_worse",
    output: str | None = None,
) -> DataFrame:
    """Consume a topic and upsert each matching document, as JSON, into a copy of ``tracker_rows``."""
    output = output or generate_temp_path(spark, "follow")
    settings = tracking.FollowSettings(
        collection=get_table_source(data_dir, "log_docs"),
        feed=get_table_source(data_dir, "doc_changes"),
        query=query,
        doc_fields=fields,
        checkpoint_root=f"{output}/checkpoints",
        topic_id=topic_id,
        tracker=f"{output}/tracker",
        start_from=get_table_source(data_dir, "tracker_rows"),
        poll_seconds=None,
    )
    await_termination(tracking.follow_topic(spark, settings))
    return open_tracker_table(spark, settings.tracker).read().select(*TRACKER_COLUMNS)


def raw_topic_to_tracker(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the raw feed into a tracker, writing invalid records to ``rejects`` with a rejection reason."""
    output = output or generate_temp_path(spark, "follow-raw")
    tracker = open_raw_tracker_table(spark, f"{output}/tracker")
    rejects_table = BatchTable(
        spark, f"{output}/rejects", tracking.REJECT_SCHEMA, upkeep=Upkeep()
    )
    feed_df = stream_table(spark, data_dir, "raw_feed")
    await_termination(
        tracking.track_raw_feed(
            feed_df,
            tracker,
            rejects_table,
            _create_drain_subscription("raw_tracker", output),
        )
    )
    return tracker.read()


def topic_to_database_tracker(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the entire feed into a database table seeded from ``tracker_rows``, and read it back.

    The database URL and table name come from the session config. A local session that sets neither
    falls back to an embedded database.
    """
    output = output or generate_temp_path(spark, "follow-database")
    if database.get_database_setting(
        spark, database.URL_SETTING
    ) or database.get_database_setting(spark, database.TABLE_SETTING):
        settings = database.DatabaseSettings.from_session(spark)
    else:
        settings = database.DatabaseSettings(
            database.get_embedded_database_url(spark, output), "tracker"
        )
    tracker = database.DatabaseTracker(spark, settings)
    tracker.load(prepare_existing_rows(read_table(spark, data_dir, "tracker_rows")))
    topic = Topic("database_tracker", fields=PAYLOAD_FIELDS)
    await_termination(
        tracking.track_changes(
            _read_change_stream(spark, data_dir),
            topic,
            tracker,
            _create_drain_subscription(topic.topic_id, output),
        )
    )
    return tracker.read()


def topic_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Display each micro-batch alongside the snapshot, using a schema inferred from the documents' JSON."""
    output = output or generate_temp_path(spark, "monitor")
    schema = ", ".join(
        f"{name} {data_type}" for name, (data_type, _) in _MONITORED_FIELDS.items()
    )
    field_paths = {name: path for name, (_, path) in _MONITORED_FIELDS.items()}
    sink = BatchTable(spark, f"{output}/seen", schema)
    await_termination(
        monitor.monitor_topic(
            _read_change_stream(spark, data_dir),
            read_table(spark, data_dir, "log_docs"),
            f"{output}/lines",
            _create_drain_subscription("monitor", output),
            lambda batch_df, batch_id: sink.append(
                monitor.select_fields_by_path(batch_df, field_paths), batch_id
            ),
        )
    )
    return sink.read()


def json_lines_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all delivered records as JSON Lines, partitioned by day, and read the archive back."""
    output = output or generate_temp_path(spark, "archive")
    await_termination(
        delivery.json_lines_sink(
            _read_change_stream(spark, data_dir),
            f"{output}/lines",
            _create_drain_subscription("archive", output),
        )
    )
    column_types = {
        "id": "string",
        "doc_version": "bigint",
        "shard": "string",
        "message": "string",
    }
    return delivery.read_json_archive(spark, f"{output}/lines", column_types)


def stream_topic_fanout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fan out a single read of the feed to all ``topics``, each with its own query, fields and cursors."""
    output = output or generate_temp_path(spark, "fan-out")
    feed_df = _read_change_stream(spark, data_dir)
    topics_df = read_table(spark, data_dir, "topics")
    cursors_df = read_table(spark, data_dir, "topic_cursors")
    await_termination(
        delivery.fan_out(
            feed_df,
            topics_df,
            cursors_df,
            f"{output}/topics",
            _create_drain_subscription("fan_out", output),
        )
    )
    return delivery.read_fan_out(feed_df, f"{output}/topics")


def stream_snapshot_then_follow(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bootstrap a consumer from the snapshot, then stream only the changes not already in the snapshot."""
    output = output or generate_temp_path(spark, "snapshot-then-feed")
    snapshot_df = read_table(spark, data_dir, "log_docs").select(
        "id", *CHANGE_KEY, "file_name", "message", "time_stamp"
    )
    sink = BatchTable(
        spark, f"{output}/delivered", f"origin string, {snapshot_df.schema.toDDL()}"
    )
    await_termination(
        delivery.snapshot_then_follow(
            snapshot_df,
            _read_change_stream(spark, data_dir),
            sink,
            _create_drain_subscription("follower", output),
        )
    )
    return sink.read()


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once feed so that each change is written exactly once."""
    fields = ["id", "indexed_at", "file_name", "message", "time_stamp"]
    return _write_deduplicated_feed(
        _read_change_stream(spark, data_dir),
        fields,
        output or generate_temp_path(spark, "exactly-once"),
    ).read()


def stream_schema_evolution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw feed into a typed table with schema evolution, adding columns and widening types as needed."""
    output = output or generate_temp_path(spark, "evolving")
    table = EvolvingTable(spark, f"{output}/table")
    await_termination(
        table.follow(
            stream_table(spark, data_dir, "raw_feed"),
            _create_drain_subscription("landing", output),
        )
    )
    return table.read()


def stream_schema_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a registry of the distinct schemas in ``commit_feed``, each with its earliest change and count."""
    output = output or generate_temp_path(spark, "schema-registry")
    registry = SchemaRegistry(spark, output)
    await_termination(
        registry.follow(
            stream_table(spark, data_dir, "commit_feed"),
            _create_drain_subscription("schema_registry", output),
        )
    )
    return registry.read().drop("schema_id")


def stream_event_time_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly change counts per severity, using the log timestamp as event time."""
    output = output or generate_temp_path(spark, "hourly-counts")
    changes_folder = _write_deduplicated_feed(
        _read_change_stream(spark, data_dir),
        ["indexed_at", "time_stamp", "severity"],
        output,
    )
    counts_table = activity.open_hourly_counts_table(spark, f"{output}/counts")
    await_termination(
        activity.count_by_event_time(
            changes_folder.stream(),
            counts_table,
            _create_drain_subscription("hourly_counts", output),
        )
    )
    return counts_table.read()


def stream_error_bursts(
    spark: SparkSession,
    data_dir: str,
    threshold: int = activity.BURST_ERROR_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Emit an alert when a log file's error count reaches the threshold within a ten-minute window."""
    output = output or generate_temp_path(spark, "bursts")
    errors_folder = _write_deduplicated_feed(
        activity.filter_file_errors(_read_change_stream(spark, data_dir)),
        ["indexed_at", "file_name"],
        output,
    )
    alerts_table = activity.open_burst_table(spark, f"{output}/alerts")
    await_termination(
        activity.alert_on_bursts(
            errors_folder.stream(),
            alerts_table,
            _create_drain_subscription("bursts", output),
            threshold,
        )
    )
    return alerts_table.read()


def stream_file_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each log file's activity, starting a new session after a gap of more than 30 minutes."""
    output = output or generate_temp_path(spark, "sessions")
    changes_folder = _write_deduplicated_feed(
        _read_change_stream(spark, data_dir),
        ["indexed_at", "file_name", "severity"],
        output,
    )
    sessions_table = activity.open_session_table(spark, f"{output}/sessions")
    await_termination(
        activity.track_sessions(
            changes_folder.stream(),
            sessions_table,
            _create_drain_subscription("sessions", output),
        )
    )
    return sessions_table.read()


def stream_replay_queue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a queue of files pending replay, adding and removing files as stage results arrive."""
    output = output or generate_temp_path(spark, "replay-queue")
    queue = stages.ReplayQueue(spark, f"{output}/queue")
    tracker_df = stream_table(spark, data_dir, "replay_tracker")
    updates_df = stream_table(spark, data_dir, "replay_updates")
    await_termination(
        queue.follow(
            tracker_df, updates_df, _create_drain_subscription("replay_queue", output)
        )
    )
    return queue.read()


def stream_stage_timeouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report newly registered files with a stage that did not complete within six hours."""
    output = output or generate_temp_path(spark, "stage-timeouts")
    timeout_monitor = stages.StageTimeoutMonitor(spark, f"{output}/progress")
    await_termination(
        timeout_monitor.follow(
            stream_table(spark, data_dir, "replay_updates"),
            _create_drain_subscription("stage_timeouts", output),
        )
    )
    return timeout_monitor.overdue()


def stream_change_acknowledgements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each change to its file's next persistence acknowledgement within six hours."""
    output = output or generate_temp_path(spark, "acknowledgements")
    ack_tracker = stages.AcknowledgementTracker(spark, output)
    updates_df = stream_table(spark, data_dir, "replay_updates")
    await_termination(
        ack_tracker.follow(
            _read_change_stream(spark, data_dir),
            updates_df,
            _create_drain_subscription("acknowledgements", output),
        )
    )
    return ack_tracker.read()


def _read_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "doc_changes")


def _create_drain_subscription(topic_id: str, output: str) -> Subscription:
    return Subscription(topic_id, f"{output}/checkpoints")


def _write_deduplicated_feed(
    feed_df: DataFrame, fields: Sequence[str], output: str
) -> DayFolder:
    deliveries_df = select_topic_fields(feed_df, fields)
    folder = delivery.open_deduplicated_folder(deliveries_df, f"{output}/changes")
    await_termination(
        delivery.drop_redeliveries(
            deliveries_df,
            folder,
            _create_drain_subscription("first_deliveries", output),
        )
    )
    return folder
