"""The payload tracker, which stores the latest document as JSON for each timestamp string.

The key is the document's raw timestamp string, without normalization. As a result, two formats of the
same instant are different keys, and documents with the same string overwrite each other. Several
operators in this module detect the resulting key variants and collisions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from tidemark.functions import json_values
from tidemark.functions.timestamps import parse_instant
from tidemark.operators.columns import with_computed_once
from tidemark.operators.components import connected_components
from tidemark.operators.documents import (
    MEMBER_NAMES,
    document_to_json,
    json_to_table,
    member_key,
    with_json_members,
)
from tidemark.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    salted_lookup_join,
)
from tidemark.operators.latest import CHANGE_KEY, CHANGE_ORDER, latest_per_key
from tidemark.operators.topics import filter_after_start_version
from tidemark.workspace import materialize

# The ``kind`` of every row, the fallback key for documents without a timestamp, and the default payload fields.
ROW_KIND = "metadata"
MISSING_KEY = "null"
PAYLOAD_FIELDS = ("id", "file_name", "message", "time_stamp")

TRACKER_COLUMNS = ("row_key", "kind", "payload", "doc_version")


def row_key(field: str = "time_stamp") -> Column:
    """Return a document's tracker key, or ``MISSING_KEY`` if the field is null."""
    return coalesce(field, lit(MISSING_KEY)).alias("row_key")


def to_tracker_rows(
    documents: DataFrame,
    fields: Sequence[str] = PAYLOAD_FIELDS,
    key: str = "time_stamp",
    tie_break: str = "shard",
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Convert each document to a tracker row to upsert, followed by its ``extra_columns``.

    When two rows have the same key and version, the one with the greater ``tie_break`` takes precedence.
    """
    return documents.select(
        row_key(key),
        lit(ROW_KIND).alias("kind"),
        document_to_json(fields).alias("payload"),
        "doc_version",
        col(tie_break).alias("tie_break"),
        *extra_columns,
    )


def prepare_existing_rows(rows: DataFrame) -> DataFrame:
    """Add a null ``tie_break`` to existing rows, so any update with the same or a higher version replaces them."""
    return rows.select(*TRACKER_COLUMNS, lit(None).cast("string").alias("tie_break"))


def merge_rows(rows: DataFrame) -> DataFrame:
    """Return the latest row for each key, ordered by ``doc_version`` and then ``tie_break``."""
    return latest_per_key(rows, ["row_key"], ["doc_version", "tie_break"])


def count_upserted_keys(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row counting the ``new_keys`` and ``updated_keys`` from upserting ``updates`` into ``existing``.

    ``updates`` must have one row per key. A key counts as updated if its version increases or is no longer null.
    """
    old = existing.select("row_key", struct("doc_version").alias("old"))
    new = updates.select("row_key", struct("doc_version").alias("new"))
    return new.join(old, "row_key", "left").agg(
        count_if(col("old").isNull()).alias("new_keys"),
        count_if(col("new") > col("old")).alias("updated_keys"),
    )


def upsert_with_outcomes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` (one row per key) into the tracker and add each key's ``outcome``."""

    def nest(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(
            "row_key", struct("doc_version", "tie_break", "kind", "payload").alias(name)
        )

    def sort_key(name: str) -> Column:
        return struct(f"{name}.doc_version", f"{name}.tie_break")

    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(
            col("offer").isNotNull() & (sort_key("offer") >= sort_key("stored")),
            "replaced",
        )
        .otherwise("kept")
    )
    joined = (
        nest(existing, "stored")
        .join(nest(updates, "offer"), "row_key", "full")
        .withColumn("outcome", outcome)
    )
    latest = when(col("outcome") == "kept", col("stored")).otherwise(col("offer"))
    return joined.select(
        "row_key",
        *[latest[column].alias(column) for column in TRACKER_COLUMNS[1:]],
        "outcome",
    )


def parse_tracker_payloads(
    tracker: DataFrame,
    fields: Sequence[str] = PAYLOAD_FIELDS,
    keep_columns: Sequence[str] = ("row_key", "doc_version"),
) -> DataFrame:
    """Return ``keep_columns`` and the payload's ``fields`` as strings. ``readable`` is true only for JSON objects."""
    schema = {field: (MEMBER_NAMES.get(field, field), "string") for field in fields}
    return json_to_table(tracker.select(*keep_columns, "payload"), schema)


def lost_writes(
    changes: DataFrame, cursors: DataFrame, topic_id: str, tracker: DataFrame
) -> DataFrame:
    """Return the changes up to the topic's cursor that should be in the tracker but aren't.

    Each row includes its ``row_key``, the ``stored_version`` and the ``problem``: missing,
    unversioned or stale.
    """
    joined = filter_after_start_version(changes).join(
        broadcast_if_small(cursors.filter(col("topic_id") == topic_id)), "shard"
    )
    consumed = joined.filter(col("doc_version") <= col("cursor_version")).select(
        row_key(), *changes.columns
    )
    stored = tracker.select(
        "row_key",
        lit(True).alias("is_stored"),
        col("doc_version").alias("stored_version"),
    )
    problem = (
        when(col("is_stored").isNull(), "missing")
        .when(col("stored_version").isNull(), "unversioned")
        .when(col("stored_version") < col("doc_version"), "stale")
    )
    expected = latest_per_key(consumed, ["row_key"]).join(stored, "row_key", "left")
    return (
        expected.withColumn("problem", problem)
        .filter(col("problem").isNotNull())
        .drop("is_stored")
    )


def find_overwritten_documents(changes: DataFrame) -> DataFrame:
    """Return the documents whose latest change is overwritten by another document with the same key."""
    keyed = changes.select("id", row_key(), *CHANGE_KEY)
    key_stats = keyed.groupBy("row_key").agg(
        max_by("id", struct(*CHANGE_ORDER)).alias("winner_id"),
        F.max("doc_version").alias("winner_version"),
        count_distinct("id").alias("key_documents"),
    )
    collisions = key_stats.filter(col("key_documents") > 1)
    joined = salted_lookup_join(
        latest_per_key(keyed, ["id"]),
        collisions,
        "row_key",
        hot=find_hot_keys(keyed, "row_key"),
    )
    return joined.filter(col("id") != col("winner_id")).select(
        "id", "row_key", "doc_version", "winner_id", "winner_version", "key_documents"
    )


def find_collision_groups(changes: DataFrame) -> DataFrame:
    """Group documents into connected components by shared timestamp strings.

    Returns each document with its component's minimum id and size. Documents that share a timestamp are
    linked to one representative rather than pairwise, so there are no more edges than changes.
    """
    timestamped = changes.filter(col("time_stamp").isNotNull()).select(
        "time_stamp", "id"
    )
    id_bounds = timestamped.groupBy("time_stamp").agg(
        F.min("id").alias("a"), F.max("id").alias("last")
    )
    edges = salted_lookup_join(
        timestamped,
        id_bounds.filter(col("a") != col("last")).drop("last"),
        "time_stamp",
    )
    components = connected_components(edges.select("a", col("id").alias("b")))

    group_stats = components.groupBy("root").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    memberships = salted_lookup_join(components, group_stats, "root").withColumnRenamed(
        "node", "id"
    )
    documents = changes.select("id").distinct().join(memberships, "id", "left")
    return documents.select(
        "id", coalesce("group_id", "id").alias("group_id"), "group_size"
    ).fillna(1, "group_size")


def find_key_variants(tracker: DataFrame) -> DataFrame:
    """Return the instants stored under multiple keys, with those keys and the one with the latest version.

    Keys are unique and an instant has a limited number of string formats, so each collected list is small.
    """
    parsed = with_computed_once(
        tracker.select("row_key", "doc_version"),
        "instant",
        parse_instant(col("row_key")),
    )
    keys_per_instant = (
        parsed.filter(col("instant").isNotNull())
        .groupBy("instant")
        .agg(
            count("*").alias("key_count"),
            sort_array(collect_list("row_key")).alias("row_keys"),
            max_by("row_key", struct("doc_version", "row_key")).alias("newest_key"),
        )
    )
    return keys_per_instant.filter(col("key_count") > 1)


def with_document_id(tracker: DataFrame) -> DataFrame:
    """Add ``id``: the payload's document id, or null if it has none."""
    return with_computed_once(
        tracker,
        "id",
        json_values.as_string(json_values.parse_json_map(col("payload"))["id"]),
    )


def rekey_by_document(tracker_with_ids: DataFrame) -> DataFrame:
    """Return the latest row for each non-null document ``id``, with ``row_key`` renamed to ``old_key``."""
    rows = tracker_with_ids.filter(col("id").isNotNull()).withColumnRenamed(
        "row_key", "old_key"
    )
    return latest_per_key(
        rows, ["id"], ["doc_version", "old_key"], merged_rows=count("*")
    )


def find_stale_rows(tracker: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the tracker rows that are out of sync with ``documents``, with the reason in ``problem``.

    The tracker never deletes rows, so correcting a document's timestamp leaves its old row behind,
    reported as ``moved``. An ``outdated`` row has the right key but an older version, and an
    ``unknown_document`` is not in the collection.
    """
    stored = with_document_id(tracker).select(
        "row_key", "id", col("doc_version").alias("stored_version")
    )
    stored = materialize(stored.filter(col("id").isNotNull()), "tracked-ids")
    current = documents.select(
        "id",
        row_key().alias("current_key"),
        col("doc_version").alias("current_version"),
    )
    problem = (
        when(col("current_key").isNull(), "unknown_document")
        .when(col("current_key") != col("row_key"), "moved")
        .when(col("stored_version") < col("current_version"), "outdated")
    )
    classified = salted_lookup_join(stored, current, "id", "left").withColumn(
        "problem", problem
    )
    return classified.filter(col("problem").isNotNull()).select(
        "row_key", "id", "problem", "stored_version", "current_key", "current_version"
    )


def find_out_of_order_keys(records: DataFrame) -> DataFrame:
    """Return the keys of a schemaless feed whose last received record does not have the highest version."""
    version = json_values.as_bigint(col("members")[MEMBER_NAMES["doc_version"]]).alias(
        "version"
    )
    keyed = with_json_members(records).select(
        "feed_seq", member_key(missing_key=MISSING_KEY).alias("row_key"), version
    )
    key_stats = keyed.groupBy("row_key").agg(
        F.max("feed_seq").alias("feed_seq"),
        max_by("version", "feed_seq").alias("stored_version"),
        F.max("version").alias("highest_version"),
    )
    return key_stats.filter(
        col("row_key").isNotNull() & (col("stored_version") < col("highest_version"))
    )


def retention_status(cutoff: Column) -> Column:
    """Return ``archived`` if the key's timestamp is before ``cutoff``, ``undated`` if unparseable, else ``kept``."""
    instant = parse_instant(col("row_key"))
    return (
        when(instant < cutoff, "archived")
        .when(instant.isNotNull(), "kept")
        .otherwise("undated")
    )
