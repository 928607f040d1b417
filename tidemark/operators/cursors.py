"""Incremental batch reads of the change feed from saved cursor positions.

A cursor (``topic_id``, ``shard``, ``cursor_version``) records the highest version that a topic has
consumed in a shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    least,
    lit,
    struct,
    when,
)

from tidemark.functions.numbers import ceil_divide
from tidemark.operators.joins import broadcast_if_small, broadcast_or_salted_join
from tidemark.operators.latest import CHANGE_KEY
from tidemark.operators.sequences import OrderedGroups
from tidemark.operators.shards import (
    MAX_PUSHED_SPANS,
    VersionRange,
    discover_new_shards,
    version_range_predicate,
)
from tidemark.operators.topics import START_VERSION, match_topics
from tidemark.workspace import materialize

# Maximum number of changes that one poll reads from a shard.
PAGE_SIZE = 500
CURSOR_KEY = ("topic_id", "shard")


def get_saved_positions(cursors: DataFrame, topic_id: str) -> dict[str, int]:
    """Return a topic's saved cursor positions, keyed by shard."""
    return dict(
        cursors.filter(col("topic_id") == topic_id)
        .select("shard", "cursor_version")
        .collect()
    )


def changes_since(
    changes: DataFrame, cursors: DataFrame, topic_id: str, shards: Sequence[str] = ()
) -> DataFrame:
    """Return the deliveries after a topic's cursor in ``shards`` (default: all shards). Duplicates are kept.

    Each shard's position is pushed down to the scan as a literal, so files the topic has already consumed are skipped
    even if another shard is new or idle. If ``shards`` is empty, new shards are discovered from the shard column.
    """
    positions = get_saved_positions(cursors, topic_id)
    polled_shards = set(
        shards or [*positions, *discover_new_shards(changes, positions)]
    )
    candidates = changes.filter(
        version_range_predicate(
            VersionRange(shard, positions.get(shard, START_VERSION))
            for shard in polled_shards
        )
    )
    if len(polled_shards) <= MAX_PUSHED_SPANS:
        return candidates
    return _filter_after_cursor(
        cursors.filter(col("topic_id") == topic_id).drop("topic_id"),
        candidates,
        ["shard"],
    )


def get_pending_changes(
    changes: DataFrame, topics: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Return the matching deliveries after each topic's cursor, for all topics at once. Duplicates are kept.

    For batch input, each shard is read only from the minimum position across all topics.
    """
    if not changes.isStreaming:
        changes = _filter_after_min_position(
            changes, _get_all_positions(changes, topics, cursors)
        )
    return _filter_after_cursor(cursors, match_topics(changes, topics), CURSOR_KEY)


def assign_page_numbers(pending: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Deduplicate one topic's pending changes and add ``poll_no``, the poll that would deliver each change."""
    numbered = (
        OrderedGroups(pending, "shard", ["doc_version"], drop_copies=True)
        .with_position("_place")
        .rows
    )
    return numbered.withColumn("poll_no", ceil_divide(col("_place"), page_size)).drop(
        "_place"
    )


def compute_cursor_updates(delivered: DataFrame) -> DataFrame:
    """Return the new ``cursor_version`` and the ``delivered`` count for each topic and shard with deliveries."""
    return delivered.groupBy(*CURSOR_KEY).agg(
        F.max("doc_version").alias("cursor_version"), count("*").alias("delivered")
    )


def advance_cursor(updates: DataFrame, cursors: DataFrame) -> DataFrame:
    """Merge the output of ``compute_cursor_updates`` into the full cursor table. Idle shards keep their position."""
    combined = updates.unionByName(cursors.withColumn("delivered", lit(0)))
    return combined.groupBy(*CURSOR_KEY).agg(
        F.max("cursor_version").alias("cursor_version"),
        F.sum("delivered").alias("delivered"),
    )


def backlog(
    changes: DataFrame,
    topics: DataFrame,
    cursors: DataFrame,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the cursor position, pending change count and polls needed for each topic and feed shard."""
    positions = materialize(_get_all_positions(changes, topics, cursors), "positions")
    pending_stats = (
        _filter_after_cursor(
            cursors,
            match_topics(_filter_after_min_position(changes, positions), topics),
            CURSOR_KEY,
        )
        .groupBy(*CURSOR_KEY)
        .agg(
            count_distinct("doc_version").alias("waiting"),
            F.min("indexed_at").alias("oldest_waiting_at"),
        )
    )
    pending_count = coalesce("waiting", lit(0))
    return positions.join(pending_stats, list(CURSOR_KEY), "left").select(
        *CURSOR_KEY,
        _cursor_position().alias("cursor_version"),
        pending_count.alias("waiting"),
        "oldest_waiting_at",
        ceil_divide(pending_count, page_size).alias("polls_needed"),
    )


def rewind(changes: DataFrame, cursors: DataFrame, since: Column) -> DataFrame:
    """Return each ``old_cursor`` with the ``new_cursor`` that replays all changes indexed at or after ``since``."""
    recent = changes.filter(col("indexed_at") >= since)
    targets = recent.groupBy("shard").agg((F.min("doc_version") - 1).alias("target"))
    updates = cursors.withColumnRenamed("cursor_version", "old_cursor").join(
        targets, "shard", "left"
    )
    new_cursor = least("old_cursor", "target").alias("new_cursor")
    return materialize(
        updates.select(*CURSOR_KEY, "old_cursor", new_cursor), "cursor-moves"
    )


def with_reopened_count(updates: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``reopened``, the number of changes each cursor is rewound past, to the output of ``rewind``.

    All rewound cursors in a shard share one target. Their old positions split the rewound versions into
    disjoint ranges, so each change is counted once, in its range, rather than once per topic.
    """
    by_old_cursor = Window.partitionBy("shard").orderBy("old_cursor")
    rewound = (
        updates.filter(col("new_cursor") < col("old_cursor"))
        .drop("topic_id")
        .distinct()
    )
    version_ranges = rewound.withColumn(
        "after", coalesce(lag("old_cursor").over(by_old_cursor), "new_cursor")
    )
    in_range = (col("doc_version") > col("after")) & (
        col("doc_version") <= col("old_cursor")
    )
    counts = (
        changes.select(*CHANGE_KEY)
        .join(broadcast_if_small(version_ranges), "shard")
        .filter(in_range)
        .groupBy("shard", "old_cursor")
        .agg(count_distinct("doc_version").alias("changes"))
    )
    # The count rows sort among the cursor rows, and the running sum's RANGE frame includes all ties on old_cursor.
    reopened = coalesce(F.sum("changes").over(by_old_cursor), lit(0))
    running_totals = updates.unionByName(counts, allowMissingColumns=True).withColumn(
        "reopened", reopened
    )
    return running_totals.filter(col("topic_id").isNotNull()).drop("changes")


def audit_cursors(
    changes: DataFrame, topics: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Return invalid or missing cursors, each with its shard's ``newest_version`` and a ``problem`` code.

    ``unknown_topic`` and ``unknown_shard`` mark orphaned cursors. An ``ahead_of_feed`` cursor will skip future
    changes. With ``no_position``, the topic will receive the shard's full history on the next poll.
    """
    max_versions = materialize(
        changes.groupBy("shard").agg(F.max("doc_version").alias("newest_version")),
        "shard-ends",
    )
    known_topics = topics.select("topic_id", lit(True).alias("is_known"))
    problem = (
        when(col("is_known").isNull(), "unknown_topic")
        .when(col("newest_version").isNull(), "unknown_shard")
        .when(col("cursor_version").isNull(), "no_position")
        .when(col("cursor_version") > col("newest_version"), "ahead_of_feed")
    )
    return (
        _cross_join_shards(topics, max_versions)
        .join(cursors, list(CURSOR_KEY), "full")
        .join(known_topics, "topic_id", "left")
        .join(max_versions, "shard", "left")
        .select(
            *CURSOR_KEY, "cursor_version", "newest_version", problem.alias("problem")
        )
        .filter(col("problem").isNotNull())
    )


def compute_trim_points(
    changes: DataFrame, topics: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Return, per shard, the oldest change still pending for any topic and how many older ones can be trimmed.

    ``keep_from`` is that change's version and ``held_by`` is the topic; both are null if nothing is pending.
    """
    oldest = F.min(
        struct(col("doc_version").alias("keep_from"), col("topic_id").alias("held_by"))
    )
    trim_points = (
        get_pending_changes(changes, topics, cursors)
        .groupBy("shard")
        .agg(oldest.alias("oldest"))
    )
    trim_points = broadcast_if_small(trim_points.select("shard", "oldest.*"))
    is_trimmable = col("keep_from").isNull() | (col("doc_version") < col("keep_from"))
    return (
        changes.select(*CHANGE_KEY)
        .distinct()
        .join(trim_points, "shard", "left")
        .groupBy(*trim_points.columns)
        .agg(count("*").alias("changes"), count_if(is_trimmable).alias("trimmable"))
    )


def _cross_join_shards(topics: DataFrame, shards: DataFrame) -> DataFrame:
    """Pair every topic with every shard. The shard list stays small: it scales with servers, not documents."""
    shard_names = shards.agg(collect_list("shard")).scalar()
    return topics.select("topic_id", shard_names.alias("names")).select(
        "topic_id", explode("names").alias("shard")
    )


def _get_all_positions(
    changes: DataFrame, topics: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Return each topic's cursor in each feed shard, or null where it has none."""
    return _cross_join_shards(topics, changes.select("shard").distinct()).join(
        cursors, list(CURSOR_KEY), "left"
    )


def _filter_after_min_position(changes: DataFrame, positions: DataFrame) -> DataFrame:
    return changes.filter(
        version_range_predicate(
            VersionRange(*row)
            for row in positions.groupBy("shard")
            .agg(F.min(_cursor_position()))
            .collect()
        )
    )


def _filter_after_cursor(
    cursors: DataFrame, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep the rows whose version is greater than the cursor position for their ``key``."""
    return (
        broadcast_or_salted_join(df, cursors, key, "left")
        .filter(col("doc_version") > _cursor_position())
        .select(*df.columns)
    )


def _cursor_position() -> Column:
    return coalesce("cursor_version", lit(START_VERSION))
