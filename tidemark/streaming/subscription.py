"""Named, checkpointed streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.operators.topics import get_topic_folder
from tidemark.session import fallback_settings, is_local
from tidemark.sources.batch_table import BatchTable

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, str], object]

# Without a watermark, state never expires, so use RocksDB to keep it on disk rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Subscription:
    """A consumer's topic ID, checkpoint location and trigger interval.

    Offsets are checkpointed in ``<checkpoint_root>/<topic_id>`` and committed once a batch is written.
    A restart retries any unfinished batch and resumes from there, and topics are independent of each other.

    Attributes:
        topic_id: May contain letters, digits, ``_``, ``.`` and ``-``.
        checkpoint_root: A directory accessible to all executors.
        poll_seconds: The trigger interval, or None to process the available data and stop.
    """

    topic_id: str
    checkpoint_root: str
    poll_seconds: int | None = None

    def __post_init__(self) -> None:
        get_topic_folder(self.checkpoint_root, self.topic_id)

    def to_files(
        self,
        stream: DataFrame,
        path: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> StreamingQuery:
        """Append the stream to a file sink with exactly-once semantics."""
        return self._start(
            stream.writeStream.format(file_format)
            .partitionBy(*partition_by)
            .option("path", path)
        )

    def to_console(self, stream: DataFrame) -> StreamingQuery:
        """Print the first rows of each micro-batch without truncating values."""
        return self._start(
            stream.writeStream.format("console").option("truncate", "false")
        )

    def to_handler(self, stream: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Call ``handler(batch_df, batch_id)`` for each micro-batch. A failure is logged and stops the query.

        ``batch_id`` is stable across retries and unique across all batches and topics.
        Spark does not prune columns through ``foreachBatch``, so select the required columns first.
        """
        return self._start(stream.writeStream.foreachBatch(self._named(handler)))

    def updates_to_table(
        self, aggregates: DataFrame, table: BatchTable
    ) -> StreamingQuery:
        """Write each micro-batch's updated aggregates to a table whose merge keeps the latest row per group.

        A retried batch is written again rather than skipped, because Spark only commits the
        aggregation state when the batch's rows are consumed.
        """
        spark = aggregates.sparkSession
        settings = dict(_STATE_STORE_SETTINGS)
        if is_local(spark):
            # Each shuffle partition has its own state store, and the default of 200 would overload one machine.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        writer = aggregates.writeStream.outputMode("update")
        with fallback_settings(spark, settings):
            return self._start(
                writer.foreachBatch(
                    self._named(lambda batch_df, _: table.append(batch_df))
                )
            )

    def _named(self, handler: BatchHandler) -> Callable[[DataFrame, int], None]:
        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            # Epoch IDs reset with a new checkpoint, but the query ID changes too, so the batch ID stays unique.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            try:
                handler(batch_df, f"{self.topic_id}-{query_id}-{epoch_id:09d}")
            except Exception as error:
                log.error(
                    "topic %s stops: batch %d failed and will be repeated: %s",
                    self.topic_id,
                    epoch_id,
                    error,
                )
                raise

        return process_batch

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        return writer.option(
            "checkpointLocation", get_topic_folder(self.checkpoint_root, self.topic_id)
        ).start()


def await_termination(query: StreamingQuery, stop_event: Event | None = None) -> None:
    """Block until the query terminates or ``stop_event`` is set. Propagates failures and always stops the query."""
    try:
        while not query.awaitTermination(1) and not (
            stop_event and stop_event.is_set()
        ):
            continue
    finally:
        query.stop()
