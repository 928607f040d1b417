"""State tables that jobs persist between runs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tidemark.operators.cursors import CURSOR_KEY
from tidemark.operators.latest import latest_per_key
from tidemark.operators.replay_writes import (
    VALUE_COLUMNS,
    merge_stamped,
    with_column_sequences,
)
from tidemark.operators.tracker import merge_rows
from tidemark.sources.batch_table import BatchTable, Upkeep
from tidemark.sources.database import DatabaseSettings, DatabaseTracker

TRACKER_SCHEMA = (
    "row_key string, kind string, payload string, doc_version bigint, tie_break string"
)
RAW_TRACKER_SCHEMA = "row_key string, kind string, payload string, feed_seq bigint"
REPLAY_SCHEMA = "id string, replay string, created_date timestamp_ntz, indexing string, persistence string"
CURSOR_SCHEMA = "topic_id string, shard string, cursor_version bigint"


class StoredReplayTracker:
    """A persistent replay tracker whose column-level updates are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str):
        schema = ", ".join(
            [REPLAY_SCHEMA, *[f"{column}_seq bigint" for column in VALUE_COLUMNS]]
        )
        self._table = BatchTable(spark, path, schema, merge_stamped, upkeep=Upkeep())

    def load(self, files: DataFrame) -> None:
        """Run the initial load of a new table. Any update takes precedence over these rows."""
        self._table.load(
            with_column_sequences(files.withColumn("update_seq", lit(None)))
        )

    def upsert(self, updates_df: DataFrame, batch_name: str | None = None) -> None:
        """Apply updates. Each column takes its value from the update with the highest ``update_seq`` that sets it."""
        self._table.upsert(with_column_sequences(updates_df), batch_name)

    def read(self) -> DataFrame:
        """Return the current state, with one row per file."""
        return self.read_stamped().select("id", *VALUE_COLUMNS)

    def read_stamped(self) -> DataFrame:
        """Like ``read``, plus ``<column>_seq``: the sequence of the update that set each value, null if initially loaded."""
        return self._table.read()

    def compact(self) -> None:
        """Compact the table into a single folder."""
        self._table.compact()


def open_tracker_table(
    spark: SparkSession, path: str, upkeep: Upkeep = Upkeep()
) -> BatchTable:
    """Open the payload tracker, which keeps the highest version of each key regardless of arrival order."""
    return BatchTable(spark, path, TRACKER_SCHEMA, merge_rows, upkeep=upkeep)


def open_tracker(
    spark: SparkSession,
    name: str,
    database_url: str | None = None,
    upkeep: Upkeep = Upkeep(),
) -> BatchTable | DatabaseTracker:
    """Open the payload tracker. ``name`` is a database table if ``database_url`` is set, and a folder path otherwise."""
    if database_url:
        return DatabaseTracker(
            spark, DatabaseSettings.from_session(spark, database_url, name)
        )
    return open_tracker_table(spark, name, upkeep)


def open_raw_tracker_table(spark: SparkSession, path: str) -> BatchTable:
    """Open the payload tracker for an unversioned feed, which keeps the last record to arrive for each key."""
    return open_latest_record_table(
        spark, path, RAW_TRACKER_SCHEMA, ["row_key"], ["feed_seq"]
    )


def open_cursor_table(
    spark: SparkSession, path: str, upkeep: Upkeep = Upkeep()
) -> BatchTable:
    """Open the table of topic cursors. Upserts only advance cursors, so topics can poll concurrently."""
    return BatchTable(spark, path, CURSOR_SCHEMA, _get_max_cursors, upkeep=upkeep)


def open_latest_record_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    key: Sequence[str],
    order: Sequence[str],
) -> BatchTable:
    """Open a table that keeps the latest record per key, as determined by the ``order`` columns."""
    return BatchTable(
        spark,
        path,
        schema,
        partial(latest_per_key, key=key, order=order),
        upkeep=Upkeep(),
    )


def scan_tracker(spark: SparkSession, name: str) -> DataFrame:
    """Read a tracker from the table or view registered as ``name`` in the session catalog."""
    return spark.table(name)


def _get_max_cursors(cursors: DataFrame) -> DataFrame:
    return cursors.groupBy(*CURSOR_KEY).agg(
        F.max("cursor_version").alias("cursor_version")
    )
