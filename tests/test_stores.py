"""Tests for stored tables under duplicate, out-of-order and interrupted writes."""

from __future__ import annotations

import shutil
import time
from itertools import count, islice
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import assert_true, col, raise_error

from tests.support import at, to_multiset, create_df
from tidemark.sources import batch_table, filesystem
from tidemark.sources.batch_table import BatchTable, Upkeep
from tidemark.sources.stores import (
    REPLAY_SCHEMA,
    TRACKER_SCHEMA,
    StoredReplayTracker,
    open_tracker_table,
)
from tidemark.workspace import SHARED_FOLDER_SETTING, generate_temp_path, shared_folder

UPSERT_ROWS = st.tuples(
    st.sampled_from(["a", "a ", "A", ""]),
    st.integers(1, 4),
    st.sampled_from(["s1", "s2"]),
)


def offers(spark, *rows):
    return create_df(
        spark,
        TRACKER_SCHEMA,
        [(key, "metadata", str(rank), *rank) for key, *rank in rows],
    )


def collect_versions_by_key(df):
    return dict(df.select("row_key", "doc_version").collect())


def simulate_process_restart(monkeypatch):
    """Reset the in-memory record of what this process has written."""
    monkeypatch.setattr(batch_table, "_written_here", set())


class FakeSession:
    """SparkSession stub, needed because a real test session can't be configured with a cluster master."""

    def __init__(self, conf):
        self.conf = conf


@settings(max_examples=4)
@given(
    st.lists(
        st.tuples(st.lists(UPSERT_ROWS, max_size=6), st.booleans()),
        min_size=2,
        max_size=4,
    )
)
def test_upsert_result_is_independent_of_batching_and_compaction(spark, steps):
    table = open_tracker_table(spark, generate_temp_path(spark, "test"))
    for batch, should_compact in steps:
        table.upsert(offers(spark, *batch))
        if should_compact:
            table.compact()
    latest_by_key = {
        row[0]: row for row in sorted(row for batch, _ in steps for row in batch)
    }
    assert to_multiset(table.read()) == to_multiset(
        offers(spark, *latest_by_key.values())
    )


def test_named_batch_append_is_idempotent_across_compaction(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(3), "topic.v1-0")
    assert table.append(spark.range(5), "topic.v1-0").count() == 3
    table.compact()
    table.append(spark.range(3), "topic.v1-0")
    assert table.read().count() == 3


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(8, numPartitions=8).filter(
        assert_true(col("id") < 7, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.append(failing_df, "one")
    no_marker_writer = spark.range(2).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{tmp_path}/batch-one.interrupted")
    assert table.read().count() == 0
    table.append(spark.range(8), "one")
    assert table.read().count() == 8


def test_rewrite_preserves_reader_snapshots_and_concurrent_batches(spark, tmp_path):
    table = open_tracker_table(spark, str(tmp_path))
    table.upsert(offers(spark, ("old", 1, "s"), ("dropped", 1, "s")), "first")
    snapshot_df = table.read()

    def filter_with_concurrent_upsert(df):
        table.upsert(offers(spark, ("new", 2, "s")), "second")
        assert collect_versions_by_key(table.read()) == {
            "old": 1,
            "dropped": 1,
            "new": 2,
        }
        return df.filter("row_key <> 'dropped'")

    table.rewrite(filter_with_concurrent_upsert)
    assert collect_versions_by_key(table.read()) == {"old": 1, "new": 2}
    assert collect_versions_by_key(snapshot_df) == {"old": 1, "dropped": 1}
    assert [Path(folder).stem for folder in table.superseded()] == ["batch-first"]


def test_maintenance_bounds_folders_and_manifests_and_keeps_appends_idempotent(
    spark, tmp_path
):
    table = BatchTable(
        spark, str(tmp_path), "id bigint", upkeep=Upkeep(max_folders=3, grace_seconds=0)
    )
    table.load(spark.range(1_000, 50_000))
    initial_folders = {folder.name for folder in tmp_path.iterdir()}
    for batch_id in range(25):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            f"topic-{batch_id:09d}",
        )
        assert len(list(tmp_path.iterdir())) <= 7
    assert initial_folders < {folder.name for folder in tmp_path.iterdir()}
    assert all(
        manifest.stat().st_size < 600 for manifest in tmp_path.glob("*/_REPLACES")
    )

    reopened_table = BatchTable(
        spark, str(tmp_path), "id bigint", upkeep=Upkeep(max_folders=3, grace_seconds=0)
    )
    for batch_id in (0, 12, 24):
        reopened_table.append(
            spark.range(batch_id, batch_id + 1), f"topic-{batch_id:09d}"
        )
    assert to_multiset(reopened_table.read().filter("id < 1000")) == to_multiset(
        (batch_id,) for batch_id in range(25)
    )


def test_maintenance_preserves_open_readers_and_folders_of_other_processes(
    spark, tmp_path, monkeypatch
):
    def upsert_batches(table, batch_ids):
        for batch_id in batch_ids:
            table.upsert(
                offers(spark, (str(batch_id), batch_id, "s")), f"topic-{batch_id}"
            )

    table_with_grace = open_tracker_table(spark, str(tmp_path), Upkeep(max_folders=2))
    upsert_batches(table_with_grace, range(3))
    snapshot_df = table_with_grace.read()
    upsert_batches(table_with_grace, range(3, 6))
    folders_before_restart = set(tmp_path.iterdir())
    simulate_process_restart(monkeypatch)
    upsert_batches(
        open_tracker_table(
            spark, str(tmp_path), Upkeep(max_folders=2, grace_seconds=0)
        ),
        range(6, 11),
    )
    assert folders_before_restart <= set(tmp_path.iterdir())
    assert len(collect_versions_by_key(snapshot_df)) == 3
    assert collect_versions_by_key(table_with_grace.read()) == {
        str(batch_id): batch_id for batch_id in range(11)
    }


@pytest.mark.parametrize("new_processes", [False, True])
def test_folder_count_stays_bounded_across_restarts(
    spark, tmp_path, monkeypatch, new_processes
):
    """A process deletes only its own folders. Older ones are listed as expired and deleted here as a user would."""
    (tmp_path / "notes").mkdir()
    offers(spark, ("foreign", 0, "s")).write.parquet(str(tmp_path / "batch-by-hand.1"))
    folder_counts = []
    for run in range(10):
        table = open_tracker_table(
            spark, str(tmp_path), Upkeep(max_folders=2, grace_seconds=0)
        )
        table.append(offers(spark, ("hot", run, "s")), f"topic-{run}")
        if new_processes:
            simulate_process_restart(monkeypatch)
            assert not table.expired()
            for folder in table.expired(grace_seconds=0):
                shutil.rmtree(folder)
        folder_counts.append(len(list(tmp_path.iterdir())))
    assert max(folder_counts[5:]) <= max(folder_counts[:5]) <= 7
    assert (tmp_path / "notes").is_dir() and (tmp_path / "batch-by-hand.1").is_dir()
    assert collect_versions_by_key(table.read()) == {"hot": 9, "foreign": 0}


def test_settle_leaves_at_most_one_folder_per_process(spark, tmp_path, monkeypatch):
    batch_ids, current_folders = count(), set()
    for n_batches in (7, 1, 3, 0):
        table = open_tracker_table(spark, str(tmp_path), Upkeep(max_folders=3))
        for batch_id in islice(batch_ids, n_batches):
            table.append(
                offers(spark, ("hot", batch_id, "s"), (f"key {batch_id}", 0, "s")),
                f"topic-{batch_id}",
            )
        table.settle(grace_seconds=0)
        simulate_process_restart(monkeypatch)
        previous_folders = current_folders
        current_folders = set(tmp_path.iterdir())
        assert previous_folders <= current_folders and len(
            current_folders - previous_folders
        ) == min(n_batches, 1)
    table.append(offers(spark, ("hot", 99, "s")), "topic-10")
    assert collect_versions_by_key(table.read()) == {"hot": 10} | {
        f"key {batch_id}": 0 for batch_id in range(11)
    }


def test_settle_waits_for_grace_period_before_deleting_folders(
    spark, tmp_path, monkeypatch
):
    table = open_tracker_table(spark, str(tmp_path))
    sleep_calls = []
    for batch_id in range(2):
        table.append(offers(spark, ("hot", batch_id, "s")), f"topic-{batch_id}")
    snapshot_df = table.read()
    fake_time = SimpleNamespace(
        time=time.time,
        sleep=lambda seconds: sleep_calls.append(
            (round(seconds, -2), collect_versions_by_key(snapshot_df))
        ),
    )
    monkeypatch.setattr(batch_table, "time", fake_time)
    table.settle()
    assert sleep_calls == [(Upkeep.grace_seconds, {"hot": 1})]
    assert len(list(tmp_path.iterdir())) == 1


def test_append_does_not_list_existing_batches(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1), "topic-0")
    for batch_id in range(1, 1_000):
        shutil.copytree(
            tmp_path / "batch-topic-0.0", tmp_path / f"batch-topic-{batch_id}.0"
        )
    monkeypatch.delattr(filesystem, "_glob")
    assert table.append(spark.range(2), "topic-999").count() == 1
    assert table.append(spark.range(2), "topic-1000").count() == 2
    assert table.folder_of("topic-1000") == f"{tmp_path}/batch-topic-1000.0"


def test_append_is_idempotent_after_expired_folders_are_deleted(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(Exception, match="made-up failure"):
        table.append(
            spark.range(1).select(raise_error("made-up failure").alias("id")), "topic-0"
        )
    table.append(spark.range(3), "topic-0")
    assert not table.expired(0)
    table.compact()
    assert [Path(folder).name for folder in table.expired(0)] == [
        "batch-topic-0.0",
        "batch-topic-0.1",
    ]
    for folder in table.expired(0):
        shutil.rmtree(folder)
    table.append(spark.range(3), "topic-0")
    assert (table.read().count(), table.last_number("topic")) == (3, 0)


def test_load_is_noop_for_existing_table(spark, tmp_path):
    table = open_tracker_table(spark, str(tmp_path))
    table.load(offers(spark, ("a", 1, "s")))
    table.load(offers(spark, ("b", 1, "s")))
    assert collect_versions_by_key(table.read()) == {"a": 1}


def test_out_of_order_replay_tracker_upsert_does_not_overwrite_newer_column_values(
    spark, tmp_path
):
    tracker = StoredReplayTracker(spark, str(tmp_path))
    update_schema = f"update_seq bigint, {REPLAY_SCHEMA}"
    tracker.load(
        create_df(spark, REPLAY_SCHEMA, [("f", "first", at("2024-01-01"), "0", "0")])
    )
    tracker.upsert(create_df(spark, update_schema, [(9, "f", None, None, "1", None)]))
    tracker.compact()
    tracker.upsert(
        create_df(
            spark,
            update_schema,
            [(-2, "f", "", None, "0", None), (3, "bare", None, None, None, None)],
        )
    )
    assert to_multiset(tracker.read()) == to_multiset(
        [("f", "", at("2024-01-01"), "1", "0"), ("bare", None, None, None, None)]
    )


def test_shared_folder_is_required_outside_local_mode():
    cluster_conf = {"spark.master": "yarn"}
    assert (
        shared_folder(
            FakeSession({**cluster_conf, SHARED_FOLDER_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(shared_folder(FakeSession({"spark.master": "local[2]"}))).is_dir()
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(FakeSession(cluster_conf))
