"""Jobs that compute exact and approximate (sketch-based) metrics on ``doc_changes``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tidemark.operators import feed, sketches
from tidemark.operators.topics import select_topic_fields
from tidemark.operators.tracker import PAYLOAD_FIELDS, row_key
from tidemark.sources.tables import read_table
from tidemark.workspace import generate_temp_path, write_table


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shard's daily volume, share of the feed and redeliveries."""
    return feed.audit_deliveries(_read_changes(spark, data_dir))


def indexing_delay_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure indexing latency per host, and count late records and records with clock skew."""
    return feed.summarize_delay_by_host(_read_changes(spark, data_dir))


def feed_document_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.05,
    fields: Sequence[str] | str = PAYLOAD_FIELDS,
) -> DataFrame:
    """Return a deterministic sample of documents with their full change history, for testing topics."""
    return feed.sample_documents(
        select_topic_fields(_read_changes(spark, data_dir), fields), fraction
    )


def approx_distinct_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct documents, files and timestamp strings per day, and documents over a rolling week."""
    return sketches.estimate_distinct_by_day(_read_changes(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency between logging and indexing for each shard."""
    return sketches.estimate_delay_quantiles(_read_changes(spark, data_dir))


def approx_hot_keys(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = ("id", "file_name", "time_stamp"),
    min_share: float = sketches.HEAVY_HITTER_SHARE,
) -> DataFrame:
    """Find hot keys: document IDs, file names and timestamp strings frequent enough to cause data skew."""
    return sketches.find_heavy_hitters(
        _read_changes(spark, data_dir), fields, min_share
    )


def approx_tracker_membership(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the tracker's keys and probe it to identify feed keys that are definitely new."""
    bloom_filter_df = sketches.build_bloom_filter(
        read_table(spark, data_dir, "tracker_rows"), "row_key"
    )
    stored_filter_df = write_table(
        bloom_filter_df, output or generate_temp_path(spark, "key-filter")
    )
    feed_keys_df = (
        _read_changes(spark, data_dir)
        .groupBy(row_key())
        .agg(count("*").alias("deliveries"))
    )
    return sketches.probe_bloom_filter(feed_keys_df, "row_key", stored_filter_df)


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "doc_changes")
