"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support import (
    to_multiset,
    create_df,
    max_partition_fraction,
    physical_plan,
    count_scanned_rows,
    get_scanned_rows_metric,
)
from tidemark.operators import cursors, pages, shards
from tidemark.operators.collection import changes_since_snapshot
from tidemark.operators.topics import Topic, match_topics
from tidemark.plans.catalog import get_all_jobs
from tidemark.sources.shard_list import ShardList
from tidemark.sources.stores import CURSOR_SCHEMA
from tidemark.workspace import write_table

JOBS = get_all_jobs()
TOPIC_SCHEMA = "topic_id string, file_prefix string, severity string, needle string"


def get_job_plan(spark, data_dir, job_name):
    return physical_plan(JOBS[job_name](spark, data_dir))


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return a callable that totals the file scan output rows of every collect() since it was last called."""
    original_collect = type(spark.range(0)).collect
    counts = []

    def collect_with_metrics(df):
        result = original_collect(df)
        counts.append(get_scanned_rows_metric(df))
        return result

    monkeypatch.setattr(type(spark.range(0)), "collect", collect_with_metrics)
    return lambda: sum(counts.pop() for _ in counts[:])


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("file_lookup", "EqualTo(id,/logs/gateway/edge-00/access.log)"),
        (
            "replay_search",
            "GreaterThan(created_date,2024-01-05T10:00), LessThan(created_date,2024-01-20T10:00)",
        ),
        ("replay_search", "In(indexing, [,0])"),
        ("collection_as_of", "LessThanOrEqual(indexed_at,2024-01-15T00:00)"),
    ],
)
def test_filters_are_pushed_down(spark, small_data, job, pushed):
    assert any(
        pushed in filters
        for filters in re.findall(
            "PushedFilters: .*", get_job_plan(spark, small_data, job)
        )
    )


def test_poll_pushes_down_version_bounds(spark, tmp_path):
    feed_df = spark.range(2, 10_000).selectExpr(
        "string(id % 2) AS shard", "id AS doc_version"
    )
    feed_df = write_table(feed_df, str(tmp_path / "feed"))
    cursors_df = create_df(
        spark,
        CURSOR_SCHEMA,
        [("t", "0", 5_000), ("t", "1", 8_000), ("t", "retired", 3)],
    )
    plan = physical_plan(cursors.changes_since(feed_df, cursors_df, "t"))
    assert "And(EqualTo(shard,0),GreaterThan(doc_version,5000))" in plan
    assert "And(EqualTo(shard,1),GreaterThan(doc_version,8000))" in plan
    page_plan = physical_plan(
        pages.fetch_topic_page(feed_df, Topic("t"), cursors_df, page_rows=1)
    )
    assert (
        "GreaterThan(doc_version,5000)),LessThanOrEqual(doc_version,5002))" in page_plan
    )


def generate_log_lines(spark, end_version, files=32):
    return spark.range(2, end_version, numPartitions=files).selectExpr(
        "string(id % 2) AS shard",
        "id AS doc_version",
        "timestamp_ntz'2024-01-01' AS indexed_at",
        "concat('/logs/', id % 7) AS file_name",
        "'INFO' AS severity",
        "string(id) AS message",
    )


def test_multi_topic_scan_starts_at_lowest_cursor(spark, tmp_path, monkeypatch):
    feed_df = write_table(generate_log_lines(spark, 10_000), str(tmp_path / "feed"))
    topics_df = create_df(
        spark, TOPIC_SCHEMA, [(name, None, None, None) for name in "ab"]
    )
    cursor_rows = [
        ("a", "0", 5_000),
        ("a", "1", 8_000),
        ("b", "0", 7_000),
        ("b", "1", 9_000),
        ("gone", "0", 3),
    ]
    cursors_df = create_df(spark, CURSOR_SCHEMA, cursor_rows)
    pending_df = cursors.get_pending_changes(feed_df, topics_df, cursors_df)
    for df in (pending_df, cursors.backlog(feed_df, topics_df, cursors_df)):
        assert "GreaterThan(doc_version,5000)" in physical_plan(df)
        assert "And(EqualTo(shard,1),GreaterThan(doc_version,8000))" in physical_plan(
            df
        )
    monkeypatch.setattr(shards, "MAX_PUSHED_SPANS", 1)
    monkeypatch.setattr(pages, "POSITIONS_PER_SEARCH", 2)
    cursor_updates_df = pages.compute_next_positions(
        feed_df, topics_df, cursors_df, page_rows=1
    )
    assert to_multiset(cursor_updates_df.select("cursor_version")) == to_multiset(
        [(5_002,), (8_001,), (7_002,), (9_001,)]
    )


def test_new_or_idle_shard_does_not_trigger_rescan_of_other_shards(spark, tmp_path):
    generate_log_lines(spark, 32_000).write.parquet(str(tmp_path), "append")
    for shard in ("idle", "new"):
        generate_log_lines(spark, 12).withColumn("shard", lit(shard)).coalesce(
            1
        ).write.parquet(str(tmp_path), "append")
    cursors_df = create_df(
        spark,
        CURSOR_SCHEMA,
        [("t", "0", 31_899), ("t", "1", 31_899), ("t", "idle", 11)],
    )
    pending_df = cursors.changes_since(
        spark.read.parquet(str(tmp_path)), cursors_df, "t"
    )
    assert pending_df.count() == 110
    assert count_scanned_rows(pending_df) < 1_100


def test_poll_scan_size_is_independent_of_backlog(spark, tmp_path, rows_read):
    cursors_df = create_df(spark, CURSOR_SCHEMA, [("t", "0", 1_000), ("t", "1", 9_000)])
    topics_df = create_df(spark, TOPIC_SCHEMA, [("t", "/logs/3", None, "1")])

    def measure_scanned_rows(backlog_size):
        writer = generate_log_lines(spark, backlog_size, files=1).write.option(
            "maxRecordsPerFile", 5_000
        )
        writer.parquet(str(tmp_path / str(backlog_size)))
        feed_df = spark.read.parquet(str(tmp_path / str(backlog_size)))
        assert (
            len(
                pages.fetch_topic_page(
                    feed_df,
                    Topic("t", "file_name = '/logs/3'"),
                    cursors_df,
                    10,
                    ["0", "1"],
                ).collect()
            )
            == 20
        )
        assert to_multiset(
            pages.compute_next_positions(
                feed_df, topics_df, cursors_df, 10, ["0", "1"]
            ).select("delivered")
        ) == to_multiset([(10,)] * 2)
        return rows_read()

    assert 0 < measure_scanned_rows(300_000) == measure_scanned_rows(30_002) < 60_000


def test_shard_list_scans_each_file_once(spark, tmp_path, rows_read):
    def refresh_shard_list():
        shard_names = ShardList(spark, str(tmp_path / "list")).refresh(
            spark.read.parquet(str(tmp_path / "a b%20"))
        )
        return shard_names, rows_read() < 1_000

    generate_log_lines(spark, 5_000, files=2).write.parquet(str(tmp_path / "a b%20"))
    assert refresh_shard_list() == (["0", "1"], False)
    assert refresh_shard_list() == (["0", "1"], True)
    pq.write_table(
        pa.table({"shard": ["1", "new"]}), tmp_path / "a b%20" / "z late 100%.parquet"
    )
    assert refresh_shard_list() == (["0", "1", "new"], True)


def test_poll_with_explicit_shards_skips_consumed_versions(spark, tmp_path):
    feed_df = write_table(generate_log_lines(spark, 10_000), str(tmp_path / "feed"))
    pending_df = cursors.changes_since(
        feed_df, create_df(spark, CURSOR_SCHEMA, [("t", "0", 9_900)]), "t", shards=["0"]
    )
    assert pending_df.count() == 49
    assert count_scanned_rows(pending_df) < 400


def test_topic_matching_avoids_skew_without_broadcast(spark, unbroadcast, low_limits):
    topics = [
        ("all", None, None, None),
        ("same", None, None, None),
        ("threes", "/logs/3", "INFO", "3"),
    ]
    matches_df = match_topics(
        generate_log_lines(unbroadcast, 4_000),
        create_df(unbroadcast, TOPIC_SCHEMA, topics),
    )
    assert "Broadcast" not in physical_plan(matches_df)
    assert max_partition_fraction(matches_df) < 0.35
    expected = [
        (topic_id, version)
        for topic_id in ("all", "same")
        for version in range(2, 4_000)
    ]
    expected += [
        ("threes", version) for version in range(3, 4_000, 7) if "3" in str(version)
    ]
    assert to_multiset(matches_df.select("topic_id", "doc_version")) == to_multiset(
        expected
    )


def test_small_batch_skips_most_of_clustered_snapshot(spark, tmp_path):
    documents_df = spark.range(32_000, numPartitions=32).selectExpr(
        "format_string('%05d', id) AS id", "5L AS doc_version"
    )
    changes_df = create_df(
        spark, "id string, doc_version bigint", [("00007", 6), ("31000", 5), ("new", 1)]
    )
    new_changes_df = changes_since_snapshot(
        changes_df, write_table(documents_df, str(tmp_path / "snapshot"))
    )
    assert count_scanned_rows(new_changes_df) == 2_000
    assert to_multiset(new_changes_df.select("id", "origin")) == to_multiset(
        [("00007", "update"), ("new", "new_document")]
    )


def test_snapshot_prunes_unused_columns(spark, small_data):
    plan = get_job_plan(spark, small_data, "collection_snapshot")
    assert (
        "ReadSchema: struct<file_name:string,message:string,time_stamp:string>" in plan
    )


@pytest.mark.parametrize(
    ("job", "most"),
    [
        ("replay_search", 0),
        ("replay_search_batch", 0),
        ("topic_query_select", 0),
        ("collection_preview", 0),
        ("json_to_table", 0),
        ("doc_to_json", 0),
        ("collection_as_of", 1),
        ("document_field_changes", 1),
        ("fatal_message_context", 1),
        ("snapshot_feed_reconcile", 2),
    ],
)
def test_plan_has_bounded_shuffles_and_no_python_udfs_or_cross_joins(
    spark, small_data, job, most
):
    plan = get_job_plan(spark, small_data, job)
    assert count_shuffles(plan) <= most
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "job", ["json_to_table", "json_schema_drift", "tracker_scan_documents"]
)
def test_json_is_parsed_once(spark, small_data, job):
    assert get_job_plan(spark, small_data, job).count("parseJson") == 1


def test_partial_aggregation_runs_before_shuffle(spark, small_data):
    assert "partial_max_by" in get_job_plan(spark, small_data, "collection_as_of")
