"""Detection of changes that a poller permanently misses because a higher version in the shard became visible first."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, to_date

from tidemark.functions.timestamps import MICROSECOND, floor_time
from tidemark.operators.joins import salted_lookup_join
from tidemark.operators.sequences import OrderedGroups
from tidemark.operators.topics import START_VERSION, filter_after_start_version
from tidemark.workspace import materialize


def find_missed_changes(changes_df: DataFrame, poll_interval: timedelta) -> DataFrame:
    """Return the distinct changes missed by a match-all topic that catches up at every multiple of ``poll_interval``.

    A poll sees changes indexed at or before its timestamp. ``cursor_version`` is the shard's cursor just before the
    first poll that sees the change, and ``passed_at`` is the time of the poll that advanced the cursor past it.
    """
    first_poll = floor_time(
        col("indexed_at") + lit(poll_interval - MICROSECOND), poll_interval
    )
    visible_df = filter_after_start_version(changes_df).withColumn("poll", first_poll)
    polls_df = materialize(_compute_poll_positions(visible_df), "polls")
    is_behind_cursor = col("doc_version") < col("cursor_version")
    polls_with_misses_df = polls_df.filter(
        col("lowest") < col("cursor_version")
    ).select("shard", "poll", "cursor_version")
    missed_df = (
        salted_lookup_join(visible_df, polls_with_misses_df, ["shard", "poll"])
        .filter(is_behind_cursor)
        .drop("poll")
    )
    missed_df = materialize(missed_df.distinct(), "missed")

    # Cursors increase monotonically, so the poll that skipped a change is the one with the next higher position.
    advances_df = polls_df.filter("highest > cursor_version").selectExpr(
        "shard", "highest AS doc_version", "poll"
    )
    combined_df = missed_df.unionByName(
        advances_df, allowMissingColumns=True
    ).withColumn("descending", -col("doc_version"))
    filled_df = (
        OrderedGroups(combined_df, "shard", ["descending"])
        .with_last_known("poll", "passed_at")
        .rows
    )
    return filled_df.filter(col("poll").isNull()).select(
        *changes_df.columns, "passed_at", "cursor_version"
    )


def _compute_poll_positions(visible_df: DataFrame) -> DataFrame:
    """Compute the ``lowest`` and ``highest`` new version and the prior ``cursor_version`` per shard and poll.

    The running maximum is computed within each day and then across days, so no window holds more than a day's polls.
    """
    version_bounds = F.min("doc_version").alias("lowest"), F.max("doc_version").alias(
        "highest"
    )
    polls_df = (
        visible_df.groupBy("shard", "poll")
        .agg(*version_bounds)
        .withColumn("day", to_date("poll"))
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    daily_max_df = polls_df.groupBy("shard", "day").agg(
        F.max("highest").alias("highest")
    )
    prior_days_max_df = daily_max_df.withColumn(
        "carried",
        F.max("highest").over(preceding_rows.partitionBy("shard").orderBy("day")),
    )
    intraday_max = F.max("highest").over(
        preceding_rows.partitionBy("shard", "day").orderBy("poll")
    )
    cursor_version = greatest(intraday_max, "carried", lit(START_VERSION))
    return polls_df.join(
        prior_days_max_df.drop("highest"), ["shard", "day"]
    ).withColumn("cursor_version", cursor_version)
