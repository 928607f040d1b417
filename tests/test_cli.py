"""Tests for the command-line interface."""

from __future__ import annotations

import os
import signal
import time
from threading import Thread

import pytest

from tests.support import to_multiset, sql
from tidemark.cli import main
from tidemark.plans.catalog import get_all_jobs, load_expected_sql
from tidemark.sources import database
from tidemark.sources.stores import open_tracker_table

FATAL = "severity = 'FATAL'"


@pytest.fixture
def subscription(spark, small_data, tmp_path):
    source_args = [
        "--collection",
        f"{small_data}/log_docs.parquet",
        "--feed",
        f"{small_data}/doc_changes.parquet",
    ]
    return [
        *source_args,
        "--checkpoints",
        str(tmp_path / "checkpoints"),
        "--topic-id",
        "fatal",
        "--drain",
    ]


@pytest.fixture
def fatal_keys(small_data):
    _, keys = sql(
        small_data,
        f"SELECT DISTINCT coalesce(time_stamp, 'null') FROM doc_changes WHERE {FATAL}",
    )
    return to_multiset(keys)


def test_follow_and_compact(spark, subscription, fatal_keys, tmp_path, capsys):
    tracker_path = str(tmp_path / "tracker")
    main(
        [
            "follow",
            *subscription,
            "--query",
            FATAL,
            "--fields",
            "*",
            "--tracker",
            tracker_path,
        ]
    )
    main(["compact", "--tracker", tracker_path])
    assert (
        to_multiset(open_tracker_table(spark, tracker_path).read().select("row_key"))
        == fatal_keys
    )
    assert f"{tracker_path}/batch-fatal-" in capsys.readouterr().out


def test_capture_and_list_expired_directories(spark, small_data, tmp_path, capsys):
    tracker_path = str(tmp_path / "tracker")
    docs_path = f"{small_data}/log_docs.parquet"
    topic_args = [
        "--checkpoints",
        str(tmp_path),
        "--topic-id",
        "t",
        "--query",
        FATAL,
        "--fields",
        "id",
    ]
    main(["capture", "--collection", docs_path, *topic_args, "--tracker", tracker_path])
    keys_df = (
        spark.read.parquet(docs_path)
        .filter(FATAL)
        .selectExpr("coalesce(time_stamp, 'null')")
        .distinct()
    )
    assert to_multiset(
        open_tracker_table(spark, tracker_path).read().select("row_key")
    ) == to_multiset(keys_df)
    open_tracker_table(spark, tracker_path).compact()
    capsys.readouterr()
    main(["expired", "--table", tracker_path, "--grace-seconds", "0"])
    assert (
        capsys.readouterr().out.splitlines()
        == open_tracker_table(spark, tracker_path).superseded()
        != []
    )


def test_follow_starts_from_existing_rows(spark, subscription, small_data, tmp_path):
    seed_path = f"{small_data}/tracker_rows.parquet"
    tracker_path = str(tmp_path / "tracker")
    main(
        [
            "follow",
            *subscription,
            "--query",
            "false",
            "--fields",
            "*",
            "--tracker",
            tracker_path,
            "--start-from",
            seed_path,
        ]
    )
    assert to_multiset(
        open_tracker_table(spark, tracker_path).read().drop("tie_break")
    ) == to_multiset(spark.read.parquet(seed_path))


def test_follow_with_settle_seconds_compacts_to_one_directory(
    spark, subscription, small_data, fatal_keys, tmp_path
):
    seed_path = f"{small_data}/tracker_rows.parquet"
    tracker_path = tmp_path / "tracker"
    topic_args = [
        "--query",
        FATAL,
        "--fields",
        "*",
        "--tracker",
        str(tracker_path),
        "--start-from",
        seed_path,
    ]
    main(["follow", *subscription, *topic_args, "--settle-seconds", "0"])
    assert len(list(tracker_path.iterdir())) == 1
    expected_keys = fatal_keys | to_multiset(
        spark.read.parquet(seed_path).select("row_key")
    )
    assert (
        to_multiset(
            open_tracker_table(spark, str(tracker_path)).read().select("row_key")
        )
        == expected_keys
    )


def test_follow_writes_to_database(spark, subscription, fatal_keys, tmp_path):
    url = database.get_embedded_database_url(spark, str(tmp_path))
    main(
        [
            "follow",
            *subscription,
            "--query",
            FATAL,
            "--fields",
            "id",
            "--tracker",
            "t",
            "--database-url",
            url,
        ]
    )
    assert to_multiset(spark.read.jdbc(url, "t").select("row_key")) == fatal_keys


def test_monitor_prints_snapshot_and_inferred_table(subscription, tmp_path, capsys):
    main(["monitor", *subscription, "--lines", str(tmp_path / "lines")])
    stdout = capsys.readouterr().out
    assert "indexed_at: timestamp_ntz" in stdout and "timeStamp|" in stdout


def test_signal_stops_polling_command(spark, subscription, tmp_path):
    def interrupt_once_started():
        deadline = time.monotonic() + 60
        while (
            signal.getsignal(signal.SIGTERM) is original_handler
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGINT)

    original_handler = signal.getsignal(signal.SIGTERM)
    Thread(target=interrupt_once_started, daemon=True).start()
    polling_args = [arg for arg in subscription if arg != "--drain"]
    main(
        [
            "follow",
            *polling_args,
            "--query",
            FATAL,
            "--fields",
            "id",
            "--tracker",
            str(tmp_path / "tracker"),
        ]
    )
    assert not spark.streams.active
    assert signal.getsignal(signal.SIGTERM) is original_handler


def test_search_saves_result(spark, small_data, tmp_path):
    table = f"parquet.`{small_data}/replay_tracker.parquet`"
    main(
        [
            "search",
            "--table",
            table,
            "--save",
            str(tmp_path / "found"),
            "2024-01-05 10:00:00",
            "2024-01-20 10:00:00",
        ]
    )
    expected = sql(small_data, load_expected_sql(get_all_jobs()["replay_search"]))[1]
    assert to_multiset(spark.read.parquet(str(tmp_path / "found"))) == to_multiset(
        expected
    )


def test_lookup_prints_result(spark, small_data, capsys):
    main(
        [
            "lookup",
            "--table",
            f"parquet.`{small_data}/replay_tracker.parquet`",
            "/logs/gateway/edge-00/access.log",
        ]
    )
    assert "|/logs/gateway/edge-00/access.log|" in capsys.readouterr().out


def test_run_forwards_job_arguments(spark, small_data, tmp_path):
    main(
        [
            "run",
            "collection_preview",
            "--data",
            small_data,
            "--set",
            "rows=3",
            "--save",
            str(tmp_path / "preview"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 3


def test_all_jobs_are_listed(capsys):
    main(["jobs"])
    stdout = capsys.readouterr().out
    assert all(f"  {name}(" in stdout for name in get_all_jobs())


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["follow", "--query", "*"], "required"),
        (
            ["run", "collection_preview", "--data", "x", "--set", "colour=red"],
            "takes no colour",
        ),
        (
            ["run", "topic_rewind", "--data", "x", "--set", "since=yesterday"],
            "no timestamp",
        ),
        (["lookup", "--table", "no_such_table", "a.log"], "no_such_table"),
    ],
)
def test_invalid_arguments_exit_with_usage_error(spark, arguments, complaint, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
    assert complaint in capsys.readouterr().err
