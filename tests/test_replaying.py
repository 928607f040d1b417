"""Tests for replay behavior across crashes, reruns and new failures."""

from __future__ import annotations

import pytest

from tests.support import at, to_multiset, create_df
from tidemark.batch.replaying import run_replay
from tidemark.sources.stores import REPLAY_SCHEMA, StoredReplayTracker

FILES = [
    ("both", "how", at("2024-01-02"), "0", ""),
    ("one", None, at("2024-01-02"), "1", "0"),
    ("empty", "how", at("2024-01-02"), "0", None),
    ("on the edge", "how", at("2024-01-01"), "0", "0"),
]
DOCUMENTS = [
    ("a", "both"),
    ("b", "both"),
    ("c", "one"),
    ("d", "on the edge"),
    ("e", None),
]
EXPECTED_AFTER_REPLAY = [
    ("both", "1", "1", "replayed", 2, 2),
    ("one", "1", "1", "replayed", 0, 1),
    ("empty", "0", None, "no_documents", 0, 0),
    ("on the edge", "0", "0", "not_selected", 0, 0),
]


@pytest.fixture
def tracker(spark, tmp_path):
    replay_tracker = StoredReplayTracker(spark, str(tmp_path / "tracker"))
    replay_tracker.load(create_df(spark, REPLAY_SCHEMA, FILES))
    return replay_tracker


@pytest.fixture
def replay(spark, tracker, tmp_path):
    documents_df = create_df(spark, "id string, file_name string", DOCUMENTS)
    bounds = "2024-01-01 00:00:00", "2024-01-03 00:00:00"
    return lambda: to_multiset(
        run_replay(tracker, documents_df, *bounds, str(tmp_path)).drop(
            "replay", "created_date"
        )
    )


def test_crash_between_send_and_tracker_upsert_creates_no_duplicates(
    spark, tracker, replay, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(tracker, "upsert", simulate_crash)
        replay()
    assert to_multiset(tracker.read()) == to_multiset(FILES)
    assert replay() == replay() == to_multiset(EXPECTED_AFTER_REPLAY)
    sent_df = spark.read.option("recursiveFileLookup", "true").parquet(
        str(tmp_path / "indexing")
    )
    assert to_multiset(sent_df.select("id", "replay")) == to_multiset(
        [("a", "how"), ("b", "how")]
    )


def test_file_is_replayed_again_after_new_failure(spark, tracker, replay):
    replay()
    tracker.upsert(
        create_df(
            spark,
            f"update_seq bigint, {REPLAY_SCHEMA}",
            [(5, "one", None, None, None, "0")],
        )
    )
    assert replay() == to_multiset(
        [
            EXPECTED_AFTER_REPLAY[0],
            ("one", "1", "1", "replayed", 0, 2),
            *EXPECTED_AFTER_REPLAY[2:],
        ]
    )
