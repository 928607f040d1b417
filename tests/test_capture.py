"""Tests for batch change data capture from a collection that is overwritten between runs."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from tests.support import to_multiset, create_df, physical_plan
from tidemark.batch.capture import (
    CaptureSettings,
    ChangeCapture,
    capture_changes,
    build_delivery_history,
)
from tidemark.sources.batch_table import Upkeep
from tidemark.sources.collection import Source

SCHEMA = "shard string, doc_version bigint, id string, time_stamp string"


@pytest.fixture
def settings(tmp_path):
    collection = Source(str(tmp_path / "collection"), schema=SCHEMA)
    policy = Upkeep(max_folders=2, grace_seconds=0)
    return CaptureSettings(
        collection,
        "*",
        "id",
        str(tmp_path / "topics"),
        "t",
        str(tmp_path / "rows"),
        upkeep=policy,
    )


def overwrite(spark, settings, *documents):
    create_df(spark, SCHEMA, documents).coalesce(1).write.parquet(
        settings.collection.path, "overwrite"
    )


def test_each_run_delivers_documents_after_shard_checkpoints(spark, settings):
    snapshots = [
        [("a", 1, "start", "t0"), ("a", 5, "x", "t1"), ("b", 9, "y", None)],
        [
            ("a", 4, "late", "t2"),
            ("a", 7, "x", "t1"),
            ("b", 9, "y", None),
            ("new", 2, "z", "null"),
        ],
    ]
    for day, documents in enumerate(snapshots, 1):
        overwrite(spark, settings, *documents)
        capture_changes(spark, settings, date(2024, 1, day))
    checkpoint_paths = set(Path(settings.checkpoint_root).rglob("*"))
    assert capture_changes(spark, settings).isEmpty()
    assert set(Path(settings.checkpoint_root).rglob("*")) == checkpoint_paths

    capture = ChangeCapture(spark, settings)
    assert to_multiset(
        build_delivery_history(capture.log.read(), capture.tracker.read())
    ) == to_multiset(
        [
            ("a", 5, "x", "t1", date(2024, 1, 1), True, False),
            ("b", 9, "y", None, date(2024, 1, 1), True, True),
            ("a", 7, "x", "t1", date(2024, 1, 2), False, True),
            ("new", 2, "z", "null", date(2024, 1, 2), True, False),
        ]
    )
    payloads = dict(capture.tracker.read().select("row_key", "payload").collect())
    assert payloads == {"t1": '{"id":"x"}', "null": '{"id":"y"}'}


def test_run_fetches_each_new_document_once(spark, settings):
    fetch_count = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def counting_predicate(_):
        fetch_count.add(1)
        return True

    overwrite(spark, settings, ("a", 2, "x", "t1"), ("a", 3, "y", "t2"))
    assert (
        capture_changes(
            spark, replace(settings, query=counting_predicate("id"), shards=["a"])
        ).count()
        == 2
    )
    assert fetch_count.value == 2


@pytest.mark.parametrize(
    "documents", [[], [("a", 1, "x", "t"), ("a", None, "y", "t"), ("b", 0, None, None)]]
)
def test_first_run_without_changes_writes_nothing(spark, settings, documents):
    overwrite(spark, settings, *documents)
    delivered_df = capture_changes(spark, settings)
    assert delivered_df.isEmpty()
    assert delivered_df.columns == [
        "shard",
        "doc_version",
        "id",
        "time_stamp",
        "run_day",
        "run_no",
    ]
    assert not [
        path for path in Path(settings.checkpoint_root).rglob("*") if path.is_file()
    ]
    assert not Path(settings.tracker).exists()


def test_idle_run_does_not_increment_run_number_or_trigger_maintenance(spark, settings):
    edge_cases = [(None, None), ("x", ""), ("x", "")]
    for version in (2, 3, 4):
        overwrite(
            spark, settings, *[("a", version, *document) for document in edge_cases]
        )
        capture_changes(spark, settings)
        checkpoint_paths = set(Path(settings.checkpoint_root).rglob("*"))
        assert capture_changes(spark, settings).isEmpty()
        assert set(Path(settings.checkpoint_root).rglob("*")) == checkpoint_paths
    log_df = (
        ChangeCapture(spark, settings).log.read().select("run_no", "id", "time_stamp")
    )
    assert to_multiset(log_df) == to_multiset(
        (run_no, *document) for run_no in (1, 2, 3) for document in edge_cases
    )


@pytest.mark.parametrize("failing", ["log", "tracker", "positions"])
def test_failed_run_does_not_advance_checkpoints_and_next_run_recovers(
    spark, settings, failing
):
    def fail(*_):
        raise OSError("made-up crash")

    overwrite(spark, settings, ("a", 2, "x", "t1"), ("a", 3, "y", "t2"))
    capture = ChangeCapture(spark, settings)
    getattr(capture, failing).append = fail
    with pytest.raises(OSError, match="made-up crash"):
        capture.run()
    assert capture.positions.read().isEmpty()

    overwrite(spark, settings, ("a", 4, "x", "t3"), ("a", 3, "y", "t2"))
    capture_changes(spark, settings)
    expected = to_multiset([(3,), (4,)] if failing == "log" else [(2,), (3,), (4,)])
    for table in (capture.log, capture.tracker):
        assert to_multiset(table.read().select("doc_version")) == expected


def test_tracker_storage_scales_with_key_count_not_run_count(spark, settings):
    for version in range(2, 10):
        overwrite(spark, settings, ("a", version, "x", "t"))
        capture_changes(spark, settings)
    assert (
        spark.read.option("recursiveFileLookup", "true")
        .parquet(settings.tracker)
        .count()
        <= 5
    )
    assert ChangeCapture(spark, settings).log.read().count() == 8


def test_delivery_history_shuffles_documents_once(unbroadcast):
    rows_with_flags = [
        (("a", 2, "x", "first", 1), True, False),
        (("b", 2, "x", "same run", 1), True, True),
        (("a", 3, "x", "update", 2), False, True),
        (("a", 3, "x", "update", 2), False, True),
        (("a", 3, "y", "same version", 2), True, True),
        (("a", 4, None, "no id", 3), False, False),
    ]
    schema = (
        "shard string, doc_version bigint, id string, message string, run_no bigint"
    )
    log_df = create_df(unbroadcast, schema, [row for row, *_ in rows_with_flags])
    tracker_df = create_df(
        unbroadcast,
        "doc_version bigint, tie_break string",
        [(2, "b"), (3, "a"), (4, None)],
    )
    history_df = build_delivery_history(log_df, tracker_df)
    assert to_multiset(history_df) == to_multiset(
        [(*row[:-1], *flags) for row, *flags in rows_with_flags]
    )
    assert (
        len(re.findall(r"Exchange\nInput .*message#", physical_plan(history_df))) == 1
    )


def test_rejects_missing_or_invalid_settings(spark, settings):
    with pytest.raises(ValueError, match="missing settings: tracker"):
        replace(settings, tracker="")
    with pytest.raises(ValueError, match="topic id"):
        capture_changes(spark, replace(settings, topic_id="../other"))
