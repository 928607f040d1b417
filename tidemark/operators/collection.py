"""Operators for inspecting a collection snapshot and merging it with the change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    posexplode,
    row_number,
    struct,
    when,
)

from tidemark.functions.log_lines import (
    SNAPSHOT_FIELDS,
    event_time,
    first_line,
    is_error,
    mask_identifiers,
)
from tidemark.operators.columns import exact_column
from tidemark.operators.joins import (
    broadcast_if_small,
    salted_lookup_join,
    prefilter_by_batch_keys,
)
from tidemark.operators.latest import latest_per_key
from tidemark.operators.sequences import OrderedGroups

PREVIEW_ROWS = 20

_MAX_PUSHDOWN_IDS = 1_000


def show_table(df: DataFrame) -> None:
    """Print the schema and the first ``PREVIEW_ROWS`` rows, in no guaranteed order."""
    df.printSchema()
    df.show(PREVIEW_ROWS)


def preview(
    df: DataFrame, order_by: Sequence[str], count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``count`` rows in the given order, numbered in ``row_no``."""
    top_rows = df.orderBy(*order_by).limit(count)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, position, data type and non-null count."""
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(field.dataType.simpleString().lower()).alias("data_type"),
            F.count(exact_column(field.name)).alias("filled_docs"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def union_with_snapshot(snapshot: DataFrame, fresh: DataFrame) -> DataFrame:
    """Union both inputs by column name, tagging each row with its ``origin``."""
    return _with_origin(snapshot, lit("snapshot")).unionByName(
        _with_origin(fresh, lit("fresh")), allowMissingColumns=True
    )


def current_state(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest version of each document. On a version tie, the feed takes precedence over the snapshot."""
    combined = snapshot.withColumn("_from_feed", lit(False)).unionByName(
        changes.withColumn("_from_feed", lit(True))
    )
    return latest_per_key(
        combined, ["id"], ["doc_version", "_from_feed", "shard"]
    ).drop("_from_feed")


def state_as_of(snapshot: DataFrame, changes: DataFrame, as_of: Column) -> DataFrame:
    """Return the point-in-time state of the collection at ``as_of``."""
    is_indexed = col("indexed_at") <= as_of
    return current_state(snapshot.filter(is_indexed), changes.filter(is_indexed))


def reconcile(
    snapshot: DataFrame,
    changes: DataFrame,
    content_cols: Sequence[str] = SNAPSHOT_FIELDS,
) -> DataFrame:
    """Compare the snapshot with the feed, returning both versions and a ``verdict`` per document."""

    def select_prefixed(documents: DataFrame, prefix: str) -> DataFrame:
        version = col("doc_version").alias(f"{prefix}_version")
        content = struct(*content_cols).alias(f"{prefix}_content")
        return documents.select("id", version, content)

    latest = latest_per_key(
        changes.select("id", "doc_version", "shard", *content_cols), ["id"]
    )
    snapshot_version = col("snapshot_version")
    feed_version = col("feed_version")
    verdict = (
        when(feed_version.isNull(), "snapshot_only")
        .when(snapshot_version.isNull(), "feed_only")
        .when(snapshot_version > feed_version, "snapshot_ahead")
        .when(snapshot_version < feed_version, "feed_ahead")
        .when(col("snapshot_content") == col("feed_content"), "same")
        .otherwise("content_differs")
    )
    joined = select_prefixed(snapshot, "snapshot").join(
        select_prefixed(latest, "feed"), "id", "full"
    )
    return joined.select("id", snapshot_version, feed_version, verdict.alias("verdict"))


def find_deleted_documents(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest change of each document that is expected in the snapshot but missing from it.

    The feed has no delete events, so deletes are inferred. The snapshot covers each shard up to its
    high-water mark (its highest version in that shard), so a missing document whose latest change is
    at or below that mark was deleted.
    """
    high_water_marks = broadcast_if_small(
        snapshot.groupBy("shard").agg(F.max("doc_version").alias("_mark"))
    )
    missing = latest_per_key(changes, ["id"]).join(snapshot, "id", "left_anti")
    return (
        missing.join(high_water_marks, "shard")
        .filter(col("doc_version") <= col("_mark"))
        .select(*changes.columns)
    )


def changes_since_snapshot(changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the changes not covered by the snapshot, with ``origin`` set to new_document or update.

    For a small batch, the ids are pushed down to the scan, which skips most of a snapshot clustered by id.
    """
    ids = [
        row[0]
        for row in changes.select("id")
        .distinct()
        .limit(_MAX_PUSHDOWN_IDS + 1)
        .collect()
    ]
    if len(ids) <= _MAX_PUSHDOWN_IDS:
        snapshot = snapshot.filter(col("id").isin(ids))
    covered_version = col("_covered_version")
    versions = prefilter_by_batch_keys(snapshot, changes, ["id"]).select(
        "id", col("doc_version").alias("_covered_version")
    )
    new_changes = salted_lookup_join(changes, versions, "id", "left").filter(
        covered_version.isNull() | (col("doc_version") > covered_version)
    )
    return _with_origin(
        new_changes, when(covered_version.isNull(), "new_document").otherwise("update")
    ).drop(covered_version)


def summarize_file_activity(documents: DataFrame) -> DataFrame:
    """Return the document count, error count, indexing time range and latest message per log file."""
    return (
        documents.filter(col("file_name").isNotNull())
        .groupBy("file_name")
        .agg(
            F.count("*").alias("documents"),
            count_if(is_error()).alias("error_documents"),
            F.min("indexed_at").alias("first_indexed_at"),
            F.max("indexed_at").alias("last_indexed_at"),
            max_by("message", struct("doc_version", "id")).alias("last_message"),
        )
    )


def count_message_patterns(documents: DataFrame) -> DataFrame:
    """Count documents and files per pattern: the first line of a message with numbers and ids masked."""
    return (
        documents.filter(col("message").isNotNull())
        .groupBy(mask_identifiers(first_line(col("message"))).alias("pattern"))
        .agg(
            F.count("*").alias("documents"),
            count_distinct("file_name").alias("files"),
            count_if(is_error()).alias("error_documents"),
            F.min("indexed_at").alias("first_indexed_at"),
        )
    )


def get_fatal_context(documents: DataFrame, num_lines: int = 3) -> DataFrame:
    """Return the ``num_lines`` lines logged before each fatal line in the same file.

    Each line looks ahead for fatal lines rather than the reverse, so only ids are copied between rows.
    Lines without a parseable timestamp sort first, outside any other line's lookahead, and are dropped at the end.
    """
    fatal_id = when(col("severity") == "FATAL", col("id")).alias("fatal_id")
    log_lines = documents.filter(col("file_name").isNotNull()).select(
        "id", *SNAPSHOT_FIELDS, event_time().alias("logged_at"), fatal_id
    )
    lookahead = (
        OrderedGroups(log_lines, "file_name", ["logged_at", "id"])
        .with_following("fatal_id", num_lines, "ahead")
        .rows
    )
    pairs = lookahead.select("*", posexplode("ahead").alias("distance", "followed_by"))
    return pairs.filter(
        col("logged_at").isNotNull() & col("followed_by").isNotNull()
    ).select(
        col("followed_by").alias("fatal_id"),
        (col("distance") + 1).alias("lines_back"),
        "file_name",
        "id",
        "message",
        "time_stamp",
    )


def _with_origin(df: DataFrame, origin: Column) -> DataFrame:
    return df.select(origin.alias("origin"), "*")
