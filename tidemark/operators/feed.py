"""Exact metrics and deterministic sampling for the change feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    to_date,
    when,
    xxhash64,
)

from tidemark.functions.log_lines import indexing_delay
from tidemark.functions.numbers import ceil_divide
from tidemark.functions.timestamps import MICROSECOND
from tidemark.operators.latest import CHANGE_KEY, get_first_changes
from tidemark.operators.sequences import OrderedGroups
from tidemark.workspace import materialize

LATE_THRESHOLD = timedelta(hours=1)
DELAY_PERCENTILES = {"median_delay_us": 50, "p95_delay_us": 95}


def audit_deliveries(changes: DataFrame) -> DataFrame:
    """Count deliveries, changes, documents and redeliveries per shard and day, with the shard's daily share."""
    delivery_counts = changes.groupBy(
        *CHANGE_KEY, "id", to_date("indexed_at").alias("indexed_day")
    ).count()
    daily = delivery_counts.groupBy("shard", "indexed_day").agg(
        F.sum("count").alias("deliveries"),
        count("*").alias("changes"),
        count_distinct("id").alias("documents"),
        count_if(col("count") > 1).alias("redelivered_changes"),
        F.max("count").alias("max_copies"),
    )
    return daily.withColumn(
        "day_share",
        col("changes") / F.sum("changes").over(Window.partitionBy("indexed_day")),
    )


def compute_first_index_delays(changes: DataFrame) -> DataFrame:
    """Return, for each document with a host, when it was first indexed and the ``delay`` since it was logged."""
    first_changes = get_first_changes(
        changes.select("id", *CHANGE_KEY, "host", "indexed_at", "time_stamp")
    )
    return first_changes.filter(col("host").isNotNull()).select(
        "id", "host", "indexed_at", indexing_delay().alias("delay")
    )


def summarize_delay_by_host(changes: DataFrame) -> DataFrame:
    """Return counts of untimed, early and late documents and exact delay percentiles per host.

    Spark's exact ``percentile`` would hold all of a host's delays in one task. Instead, the delays are
    ranked in slices and the rows at the target ranks are selected.
    """
    delays = materialize(
        compute_first_index_delays(changes).drop("indexed_at"), "delays"
    )
    delay = col("delay")
    counts = delays.groupBy("host").agg(
        count("*").alias("documents"),
        count_if(delay.isNull()).alias("untimed"),
        count_if(delay < 0).alias("early"),
        count_if(delay > LATE_THRESHOLD // MICROSECOND).alias("late"),
    )
    counts = materialize(counts, "host-counts")

    # Null delays sort first, so offset each percentile's rank by the number of untimed documents.
    timed_count = col("documents") - col("untimed")
    percentile_ranks = [
        struct(
            lit(name).alias("name"),
            (col("untimed") + ceil_divide(timed_count * percent, 100)).alias("place"),
        )
        for name, percent in DELAY_PERCENTILES.items()
    ]
    target_ranks = counts.select("*", inline(array(*percentile_ranks)))
    ranked = OrderedGroups(delays, "host", ["delay", "id"]).with_position("place").rows
    percentile_aggs = [
        F.max(when(col("name") == name, delay)).alias(name)
        for name in DELAY_PERCENTILES
    ]
    return (
        ranked.join(target_ranks, ["host", "place"])
        .groupBy(*counts.columns)
        .agg(*percentile_aggs)
    )


def sample_documents(changes: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Sample approximately ``share`` of the documents and return all of their changes, deduplicated.

    Documents are selected by a hash of their id alone, so the sample is deterministic, contains complete
    histories and never loses a document as the feed grows.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must be from 0 to 1, not {share}")
    normalized_hash = shiftrightunsigned(xxhash64("id", lit(seed)), 11) / 2.0**53
    return changes.filter(normalized_hash < share).distinct()
