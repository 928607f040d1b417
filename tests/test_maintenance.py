"""Tests for the persisted output and idempotency of the tracker jobs."""

from __future__ import annotations

import pytest

from tests.support import at, to_multiset, create_df
from tidemark.batch import maintenance
from tidemark.operators import replay
from tidemark.operators.tracker import TRACKER_COLUMNS
from tidemark.plans.replay import jobs as replay_jobs
from tidemark.plans.tracker import jobs
from tidemark.sources.stores import REPLAY_SCHEMA, open_tracker_table
from tidemark.sources.tables import read_table


def stored(spark, path):
    return open_tracker_table(spark, str(path)).read().select(*TRACKER_COLUMNS)


def test_backfill_reports_stored_rows_and_is_idempotent(spark, awkward_data, tmp_path):
    reported_rows = to_multiset(
        jobs.tracker_batch_upsert(spark, awkward_data, output=str(tmp_path)).drop(
            "outcome"
        )
    )
    assert to_multiset(stored(spark, tmp_path / "tracker")) == reported_rows
    assert (
        jobs.tracker_batch_upsert(spark, awkward_data, output=str(tmp_path))
        .filter("outcome = 'inserted'")
        .isEmpty()
    )
    assert to_multiset(stored(spark, tmp_path / "tracker")) == reported_rows


def test_no_lost_writes_remain_after_repair(spark, awkward_data, tmp_path):
    assert not jobs.tracker_lost_writes(
        spark, awkward_data, output=str(tmp_path)
    ).isEmpty()
    assert jobs.tracker_lost_writes(spark, awkward_data, output=str(tmp_path)).isEmpty()


def test_retention_stores_each_row_in_one_table_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    first_run = to_multiset(
        jobs.tracker_retention(spark, awkward_data, output=str(tmp_path))
    )
    assert (
        to_multiset(jobs.tracker_retention(spark, awkward_data, output=str(tmp_path)))
        == first_run
    )
    assert to_multiset(stored(spark, tmp_path / "archive")) == to_multiset(
        row[:-1] for row in first_run if row[-1] == "archived"
    )
    assert to_multiset(stored(spark, tmp_path / "tracker")) == to_multiset(
        row[:-1] for row in first_run if row[-1] != "archived"
    )


def test_rekeying_merges_or_quarantines_every_row(spark, awkward_data, tmp_path):
    rekeyed_df = jobs.tracker_rekey_by_document(
        spark, awkward_data, output=str(tmp_path)
    )
    merged_count = sum(row.merged_rows for row in rekeyed_df.collect())
    quarantined_count = spark.read.parquet(str(tmp_path / "quarantine")).count()
    assert (
        merged_count + quarantined_count
        == read_table(spark, awkward_data, "tracker_rows").count()
    )


def test_compaction_preserves_table_contents(spark, awkward_data, tmp_path):
    changes_df = read_table(spark, awkward_data, "doc_changes")
    table = maintenance.write_daily_batches(changes_df, str(tmp_path))
    assert (
        len(list(tmp_path.glob("*/batch=*")))
        == changes_df.selectExpr("date(indexed_at)").distinct().count()
    )
    before_df = table.read()
    table.compact()
    assert to_multiset(table.read()) == to_multiset(before_df)
    assert all("/whole-" in file for file in table.read().inputFiles())


def test_unparseable_windows_are_quarantined_with_reason(spark, awkward_data, tmp_path):
    replay_jobs.replay_search_batch(
        spark, awkward_data, output=str(tmp_path / "rejects")
    )
    reason_counts_df = (
        spark.read.parquet(str(tmp_path / "rejects")).groupBy("reason").count()
    )
    assert to_multiset(reason_counts_df) == to_multiset(
        [("bad_from_date", 6), ("bad_to_date", 6)]
    )


class TestReplaySearch:
    @pytest.fixture
    def files(self, spark):
        noon = at("2024-01-01 12:00")
        states = {
            "at the start": (at("2024-01-01"), "0", "0"),
            "just after": (at("2024-01-01 00:00:00.000001"), "0", "1"),
            "empty flag": (noon, "1", ""),
            "done": (noon, "1", "1"),
            "unset": (noon, None, "1"),
            "unset and failed": (noon, None, "0"),
            "junk": (noon, " ", "00"),
            "at the end": (at("2024-01-02"), "0", "0"),
            "undated": (None, "0", "0"),
        }
        return create_df(
            spark,
            REPLAY_SCHEMA,
            [(name, None, *state) for name, state in states.items()],
        )

    def test_bounds_are_exclusive_and_any_pending_flag_matches(self, files):
        candidates_df = replay.find_replay_candidates(
            files, "2024-01-01 00:00:00", "2024-01-02 00:00:00"
        )
        assert {row.id for row in candidates_df.collect()} == {
            "just after",
            "empty flag",
            "unset and failed",
        }

    def test_null_pending_option_includes_null_flags(self, files):
        extra_df = replay.stage_pending(files, null_pending=True).exceptAll(
            replay.stage_pending(files)
        )
        assert [row.id for row in extra_df.collect()] == ["unset"]

    def test_invalid_timestamp_bound_raises(self, files):
        with pytest.raises(ValueError, match="no timestamp"):
            replay.find_replay_candidates(files, "2024-01-01 00:00:00", "tomorrow")

    def test_file_lookup_reads_tracker_by_table_name(self, spark, files):
        files.createOrReplaceTempView("some_files")
        assert to_multiset(
            replay_jobs.file_lookup(spark, "unused", "done", table="some_files")
        ) == to_multiset([("done", None)])
        assert replay_jobs.file_lookup(
            spark, "unused", "d%' OR '1' = '1", table="some_files"
        ).isEmpty()
