"""Tests for the JDBC tracker against an embedded SQL database."""

from __future__ import annotations

from dataclasses import replace
from itertools import pairwise
from uuid import uuid4

import pytest

from tests.support import to_multiset, create_df
from tidemark.sources import database
from tidemark.sources.database import DatabaseSettings, DatabaseTracker
from tidemark.sources.stores import TRACKER_SCHEMA


@pytest.fixture(scope="module")
def url(spark, tmp_path_factory):
    return database.get_embedded_database_url(
        spark, str(tmp_path_factory.mktemp("database"))
    )


@pytest.fixture
def tracker(spark, url):
    return DatabaseTracker(
        spark, DatabaseSettings(url, f"app.tracker_{uuid4().hex[:8]}", connections=3)
    )


def offers(spark, *rows):
    return create_df(
        spark, TRACKER_SCHEMA, [(key, "metadata", *values) for key, *values in rows]
    )


def read_payloads(tracker):
    return dict(tracker.read().select("row_key", "payload").collect())


def count(spark, url, table, condition):
    return spark.read.jdbc(
        url, f"(SELECT 1 AS one FROM {table} WHERE {condition}) matching"
    ).count()


def test_keys_match_exactly_and_text_is_not_truncated(spark, tracker):
    # The SQL injection string is synthetic test data.
    texts = ["a", "a ", "A", "", "x'); DROP TABLE tracker; --", "é🚀" * 40_000]
    tracker.upsert(offers(spark, *[(text, text, 1, "s") for text in texts]))
    assert read_payloads(tracker) == {text: text for text in texts}


def test_upsert_keeps_highest_version_regardless_of_batch_order(spark, tracker):
    sort_keys = {
        "stale": (1, "b"),
        "ahead": (9, "a"),
        "none": (None, None),
        "tie": (5, "😀"),
    }
    first_df = offers(
        spark, *[(key, "old", *sort_key) for key, sort_key in sort_keys.items()]
    )
    second_df = offers(spark, *[(key, "new", 5, "～") for key in sort_keys])
    for batch_df in (first_df, second_df, first_df, second_df):
        tracker.upsert(batch_df)
    assert read_payloads(tracker) == {
        "stale": "new",
        "ahead": "old",
        "none": "new",
        "tie": "old",
    }
    assert to_multiset(DatabaseTracker(spark, tracker.settings).read()) == to_multiset(
        tracker.read()
    )


@pytest.mark.parametrize("stored_before", [False, True])
def test_upsert_deduplicates_rows_staged_by_retried_tasks(
    spark, tracker, monkeypatch, stored_before
):
    if stored_before:
        tracker.upsert(offers(spark, ("a", "old", 1, "s")))
    original_stage = tracker._stage
    keys = ["a", *map(str, range(3_000))]
    monkeypatch.setattr(
        tracker,
        "_stage",
        lambda df, table: [original_stage(df, table) for _ in range(3)],
    )
    tracker.upsert(offers(spark, *[(key, "new", 2, "s") for key in keys]))
    assert read_payloads(tracker) == dict.fromkeys(keys, "new")


def test_load_skips_non_empty_table(spark, tracker):
    tracker.load(offers(spark, ("a", "first", 1, None)))
    tracker.load(offers(spark, ("a", "second", 2, None), ("b", "second", 2, None)))
    assert read_payloads(tracker) == {"a": "first"}


def test_retried_batch_drops_orphaned_staging_table(spark, url, tracker, monkeypatch):
    original_execute = tracker._execute
    table_name = tracker.settings.table.removeprefix("app.").upper()

    def fail_after_staging(*statements):
        if not statements[0].startswith("CREATE TABLE"):
            raise OSError("made-up kill")
        original_execute(*statements)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up kill"):
        patch.setattr(tracker, "_execute", fail_after_staging)
        tracker.upsert(offers(spark, ("a", "new", 1, "s")), "topic-7")
    assert count(spark, url, "sys.systables", f"tablename LIKE '{table_name}%'") == 2
    tracker.upsert(offers(spark, ("a", "new", 1, "s")), "topic-7")
    assert count(spark, url, "sys.systables", f"tablename LIKE '{table_name}%'") == 1
    assert read_payloads(tracker) == {"a": "new"}


def test_batch_can_be_split_across_transactions(spark, tracker):
    chunked_tracker = DatabaseTracker(
        spark, replace(tracker.settings, connections=1, transactions=5)
    )
    chunked_tracker.load(
        offers(spark, *[(str(number), "old", number % 3, "s") for number in range(60)])
    )
    chunked_tracker.upsert(
        offers(spark, *[(str(number), "new", 1, "t") for number in range(90)])
    )
    assert read_payloads(tracker) == {
        str(n): "old" if n < 60 and n % 3 == 2 else "new" for n in range(90)
    }


@pytest.mark.parametrize("write", ["load", "upsert"])
def test_transaction_size_is_bounded_and_retry_completes_partial_write(
    spark, url, tracker, monkeypatch, write
):
    chunked_tracker = DatabaseTracker(
        spark, replace(tracker.settings, transaction_rows=200)
    )
    batch_df = offers(spark, *[(str(n), "new", 1, "s") for n in range(1_400)])
    original_execute = chunked_tracker._execute
    row_counts = [0]

    def fail_after_four_inserts(*statements):
        if "INSERT" in statements[-1] and len(row_counts) > 4:
            raise OSError("made-up outage")
        original_execute(*statements)
        if "INSERT" in statements[-1]:
            row_counts.append(count(spark, url, tracker.settings.table, "1 = 1"))

    monkeypatch.setattr(chunked_tracker, "_execute", fail_after_four_inserts)
    with pytest.raises(OSError, match="made-up outage"):
        getattr(chunked_tracker, write)(batch_df)
    assert all(150 < after - before < 250 for before, after in pairwise(row_counts))
    getattr(DatabaseTracker(spark, chunked_tracker.settings), write)(batch_df)
    assert read_payloads(tracker) == dict.fromkeys(map(str, range(1_400)), "new")


def test_exists_suppresses_only_missing_table_errors(tracker):
    assert not tracker._exists("app.absent")
    with pytest.raises(Exception, match="Syntax error"):
        tracker._exists("select")


def test_failed_batch_leaves_no_rows_staging_tables_or_connections(spark, url, tracker):
    with pytest.raises(Exception, match="NULL"):
        tracker.upsert(
            offers(
                spark,
                *[(str(number), "fine", 1, "s") for number in range(20)],
                ("bad", None, 1, "s"),
            )
        )
    assert read_payloads(tracker) == {}
    table_name = tracker.settings.table.removeprefix("app.").upper()
    assert count(spark, url, "sys.systables", f"tablename LIKE '{table_name}%'") == 1
    assert (
        count(spark, url, "syscs_diag.transaction_table", "type = 'UserTransaction'")
        == 1
    )


@pytest.mark.parametrize(
    ("url", "table"), [(None, "tracker"), ("jdbc:x", ""), ("jdbc:x", "t; DROP TABLE t")]
)
def test_rejects_missing_or_unsafe_settings(url, table):
    with pytest.raises(ValueError, match="needs|plain table name"):
        DatabaseSettings(url, table)


def test_settings_precedence_is_arguments_then_session_then_environment(
    spark, monkeypatch
):
    session = spark.newSession()
    with pytest.raises(ValueError, match=database.URL_SETTING):
        DatabaseSettings.from_session(session)
    monkeypatch.setenv("TIDEMARK_DATABASE_URL", "jdbc:from-environment")
    monkeypatch.setenv("TIDEMARK_DATABASE_TABLE", "from_environment")
    session.conf.set(database.TABLE_SETTING, "from_session")
    assert DatabaseSettings.from_session(session) == DatabaseSettings(
        "jdbc:from-environment", "from_session"
    )
    assert DatabaseSettings.from_session(session, table="given").table == "given"
    session.conf.set(f"{database.PROPERTY_PREFIX}user", "someone")
    session.conf.set(database.TEXT_TYPE_SETTING, "TEXT")
    settings = DatabaseSettings.from_session(session)
    assert (settings.properties, settings.text_type) == ({"user": "someone"}, "TEXT")
