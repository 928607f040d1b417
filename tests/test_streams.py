"""Tests for streaming queries under restarts, late-arriving data and failures."""

from __future__ import annotations

import json
import os
import time
from dataclasses import replace
from itertools import count
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import to_json

from tests import awkward
from tests.plain_json import (
    DEEP_DUPLICATE_KEY_PAYLOAD,
    ADVERSARIAL_PAYLOADS,
    LONG_KEY_PAYLOAD,
    REJECTED_PAYLOADS,
    nested,
)
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    create_df,
    records,
    run_ahead,
)
from tidemark.operators import inferred_table
from tidemark.operators.inferred_table import infer_table
from tidemark.operators.topics import Topic
from tidemark.plans.catalog import load_expected_sql, get_jobs_in_area
from tidemark.sources import collection
from tidemark.sources.collection import Source, topic_subscribe
from tidemark.sources.stores import REPLAY_SCHEMA
from tidemark.sources.tables import read_table, stream_table
from tidemark.streaming import activity, delivery, stages
from tidemark.streaming.evolution import EvolvingTable
from tidemark.streaming.monitor import monitor_topic
from tidemark.streaming.subscription import Subscription, await_termination

JOBS = {
    name: job
    for name, job in get_jobs_in_area("streams").items()
    if load_expected_sql(job)
}
FEEDS = ("doc_changes", "raw_feed", "replay_updates")
RAW_FEED_SCHEMA = "feed_seq bigint, received_at timestamp_ntz, payload string"
FEED_SCHEMA = "id string, doc_version bigint, shard string, file_name string, message string, time_stamp string"


@pytest.fixture(scope="class")
def resumed(request, spark, tmp_path_factory):
    """Yield each job's data directory and result after three runs, each adding a random third of the feeds."""
    tables = awkward.generate_tables(seed=1)
    root = tmp_path_factory.mktemp("resumed")

    def run_incrementally(job):
        data_dir, rng = root / job / "data", Random(job)
        awkward.write_tables(
            data_dir, {name: rows for name, rows in tables.items() if name not in FEEDS}
        )
        shuffled_feeds = {
            name: rng.sample(tables[name], len(tables[name])) for name in FEEDS
        }
        for part in range(3):
            awkward.write_tables(
                data_dir,
                {name: rows[part::3] for name, rows in shuffled_feeds.items()},
                part,
            )
            result_df = JOBS[job](
                spark, str(data_dir), output=str(root / job / "output")
            )
        return str(data_dir), result_df.toArrow()

    with run_ahead(request, run_incrementally) as results:
        yield results


class TestRestarts:
    @pytest.mark.parametrize("job", JOBS)
    def test_incremental_runs_match_single_run(self, job, resumed):
        data_dir, result = resumed[job].result()
        assert_matches_sql(result, data_dir, load_expected_sql(JOBS[job]))


class LandingZone:
    """File source that receives changes one file at a time and is read one file per micro-batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.source = Source(
            str(folder), options={"maxFilesPerTrigger": "1"}, schema=FEED_SCHEMA
        )

    def add(self, *versions):
        rows = [
            (f"d{version}", version, "s", None, "it's", f"t{version}")
            for version in versions
        ]
        create_df(self.spark, FEED_SCHEMA, rows).coalesce(1).write.parquet(
            self.source.path, mode="append"
        )

    def stream(self):
        return topic_subscribe(self.spark, self.source)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


def collect_sorted_versions(df):
    return sorted(row.doc_version for row in df.select("doc_version").collect())


def test_topics_resume_independently(spark, landing, tmp_path):
    def run_topic(topic_id):
        root = str(tmp_path / "topics")
        await_termination(
            delivery.deliver_topic(
                landing.stream(), Topic(topic_id), root, str(tmp_path / "checkpoints")
            )
        )
        return collect_sorted_versions(
            delivery.read_topic(spark, root, topic_id, FEED_SCHEMA)
        )

    landing.add(1, 2, 5, 5)
    assert run_topic("first") == [2, 5, 5]
    landing.add(3)
    assert (
        run_topic("first") == run_topic("first") == run_topic("second") == [2, 3, 5, 5]
    )


def test_aggregation_recovers_from_failure_after_write(spark, tmp_path, monkeypatch):
    source = Source(str(tmp_path / "feed"))
    subscription = Subscription("counts", str(tmp_path / "checkpoints"))
    table = activity.open_hourly_counts_table(spark, str(tmp_path / "counts"))
    original_append = table.append

    def append_and_fail(*args):
        original_append(*args)
        raise OSError("made-up crash")

    def write_input_and_run():
        rows = [("2024-01-01 10:30:00", "WARN")]
        create_df(spark, "time_stamp string, severity string", rows).write.parquet(
            source.path, "append"
        )
        await_termination(
            activity.count_by_event_time(
                topic_subscribe(spark, source), table, subscription
            )
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(table, "append", append_and_fail)
        write_input_and_run()
    write_input_and_run()
    assert to_multiset(table.read()) == to_multiset(
        [(at("2024-01-01 10:00"), "WARN", 2)]
    )


def test_reads_new_file_with_old_modification_time(spark, landing, tmp_path):
    root = str(tmp_path / "topics")
    landing.add(2)
    await_termination(
        delivery.deliver_topic(
            landing.stream(), Topic("t"), root, str(tmp_path / "checkpoints")
        )
    )
    existing_files = set(Path(landing.source.path).glob("*.parquet"))
    landing.add(3)
    for file in set(Path(landing.source.path).glob("*.parquet")) - existing_files:
        os.utime(file, (1e9, 1e9))
    await_termination(
        delivery.deliver_topic(
            landing.stream(), Topic("t"), root, str(tmp_path / "checkpoints")
        )
    )
    assert collect_sorted_versions(
        delivery.read_topic(spark, root, "t", FEED_SCHEMA)
    ) == [2, 3]


def test_file_is_dequeued_and_requeued_across_compactions(spark, tmp_path):
    tracker_source = Source(str(tmp_path / "tracker"))
    updates_source = Source(str(tmp_path / "writes"))
    create_df(spark, REPLAY_SCHEMA, [("f", "how", None, "0", "1")]).write.parquet(
        tracker_source.path
    )
    queue = stages.ReplayQueue(spark, str(tmp_path / "queue"))
    subscription = Subscription("queue", str(tmp_path / "checkpoints"))

    def update_and_read_queue(update_seq, indexing):
        updates = [(update_seq, "f", None, None, indexing, None)]
        create_df(spark, f"update_seq bigint, {REPLAY_SCHEMA}", updates).write.parquet(
            updates_source.path, "append"
        )
        await_termination(
            queue.follow(
                topic_subscribe(spark, tracker_source),
                topic_subscribe(spark, updates_source),
                subscription,
            )
        )
        queue.compact()
        return to_multiset(queue.read())

    assert not update_and_read_queue(5, "1")
    assert not update_and_read_queue(4, "0")
    assert update_and_read_queue(6, "") == to_multiset([("f", "how", "", "1", 6)])


def test_json_lines_sink_writes_to_console_without_path(spark, small_data, tmp_path):
    feed_df = stream_table(spark, small_data, "doc_changes").filter(
        "severity = 'FATAL'"
    )
    query = delivery.json_lines_sink(
        feed_df, None, Subscription("console", str(tmp_path))
    )
    await_termination(query)
    assert query.lastProgress.sink.numOutputRows > 0


@pytest.mark.parametrize("topic_id", ["", "../other", "a/b", "*"])
def test_rejects_path_unsafe_topic_id(topic_id):
    with pytest.raises(ValueError, match="topic id"):
        Subscription(topic_id, "checkpoints")


def test_rejected_records_are_stored_with_reason(spark, awkward_data, tmp_path):
    JOBS["raw_topic_to_tracker"](spark, awkward_data, output=str(tmp_path))
    rejected_df = spark.read.option("recursiveFileLookup", "true").parquet(
        str(tmp_path / "rejects")
    )
    assert {row.reason for row in rejected_df.collect()} == {
        "malformed_json",
        "non_string_key",
    }
    assert {
        row.payload for row in rejected_df.filter("reason = 'malformed_json'").collect()
    } == set(awkward.NON_OBJECT_PAYLOADS)


def test_sinks_partition_output_by_topic_and_day(spark, small_data, tmp_path):
    delivered_df = JOBS["stream_topic_fanout"](
        spark, small_data, output=str(tmp_path / "fan-out")
    )
    partitions = {
        folder.name for folder in (tmp_path / "fan-out" / "topics").glob("topic=*")
    }
    assert partitions == {
        f"topic={row.topic_id}"
        for row in delivered_df.select("topic_id").distinct().collect()
    }
    archive_df = JOBS["json_lines_sink"](
        spark, small_data, output=str(tmp_path / "archive")
    )
    line_count = sum(
        file.read_bytes().count(b"\n")
        for file in (tmp_path / "archive" / "lines").glob("archive_day=*/*.txt")
    )
    assert line_count == archive_df.count()


def test_monitor_handles_path_with_space_and_percent_sign(spark, landing, tmp_path):
    landing.add(2, 3)
    batches = []
    subscription = Subscription("monitor", str(tmp_path / "checkpoints"))
    snapshot_df = spark.range(1)
    lines_path = str(tmp_path / "a b%20c" / "100%")
    await_termination(
        monitor_topic(
            landing.stream(),
            snapshot_df,
            lines_path,
            subscription,
            lambda df, _: batches.append(df),
        )
    )
    assert [sorted(row["_version_"] for row in records(df)) for df in batches] == [
        [2, 3]
    ]


class TestEvolvingTable:
    @pytest.fixture
    def land(self, spark, tmp_path):
        """Return a function that ingests payloads in a new run and reads the table. Malformed ones are synthetic."""
        source = Source(str(tmp_path / "feed"))
        sequence_numbers = iter(range(1_000))
        subscription = Subscription("landing", str(tmp_path / "checkpoints"))

        def ingest(*payloads, with_reason=False):
            rows = [
                (next(sequence_numbers), at("2024-01-01"), payload)
                for payload in payloads
            ]
            create_df(spark, RAW_FEED_SCHEMA, rows).write.parquet(source.path, "append")
            table = EvolvingTable(spark, str(tmp_path / "table"))
            await_termination(
                table.follow(topic_subscribe(spark, source), subscription)
            )
            ingested_df = (
                table.read().orderBy("feed_seq").drop("feed_seq", "received_at")
            )
            return ingested_df if with_reason else ingested_df.drop("rescue_reason")

        return ingest

    def test_columns_are_added_and_widened_across_restarts(self, land):
        initial_df = land(
            '{"n": 9007199254740993, "v": 1, "gone": null, "http": {"status": 200}}'
        )
        assert initial_df.dtypes[1:] == [
            ("http", "struct<status:bigint>"),
            ("n", "bigint"),
            ("v", "bigint"),
        ]
        assert (
            dict(land('{"v": 2.5, "tags": ["a", "b"], "ok": true}').dtypes)["v"]
            == "double"
        )
        result_df = land('{"n": "many", "ok": ["x"]}').select(
            "n", "v", "tags", "ok", "http.status"
        )
        assert [tuple(row.values()) for row in records(result_df)] == [
            ("9007199254740993", 1.0, None, None, 200),
            (None, 2.5, ["a", "b"], "true", None),
            ("many", None, None, '["x"]', None),
        ]

    def test_nested_types_are_preserved_and_widened_at_any_depth(self, land):
        initial_df = land(
            '{"e": {}, "n": [1, 2], "a": {"b": {"c": 1}}, "m": [[{"k": 1}], []]}',
            '{"a": ',
            "{}",
        )
        assert (
            dict(initial_df.dtypes)["n"] == "array<bigint>"
            and dict(initial_df.dtypes)["a"] == "struct<b:struct<c:bigint>>"
        )
        assert [row["e"] is not None for row in records(initial_df)] == [
            True,
            False,
            False,
        ]
        rows = records(
            land(
                '{"e": {"x": true}, "n": [0.5, null], "a": {"b": {"c": "one"}}, "m": [[{"K": 2}]]}'
            )
        )
        assert [tuple(row.values()) for row in rows] == [
            (
                None,
                {"b": {"c": "1"}},
                {"x": None},
                [[{"k": 1, "K_2": None}], []],
                [1.0, 2.0],
            ),
            ('{"a": ', None, None, None, None),
            (None, None, None, None, None),
            (
                None,
                {"b": {"c": "one"}},
                {"x": True},
                [[{"k": None, "K_2": 2}]],
                [0.5, None],
            ),
        ]

    def test_adversarial_payloads_do_not_fail_stream_or_hide_existing_rows(self, land):
        depths = (400, 900, 1_100)
        land('{"n": 1}', *ADVERSARIAL_PAYLOADS)
        land(*[nested(f"d{depth}", depth, "7") for depth in depths], *REJECTED_PAYLOADS)
        result_df = land('{"n": 2.5}', with_reason=True)
        assert to_multiset(result_df.select("n").dropna()) == to_multiset(
            [(1.0,), (2.5,)]
        )
        for depth in depths[:2]:
            subtree_df = result_df.select(
                to_json(".".join([f"d{depth}"] * 32)).alias("below")
            ).dropna()
            assert to_multiset(subtree_df) == to_multiset(
                [(nested(f"d{depth}", depth - 32, "7"),)]
            )
        rescue_reasons = dict(
            result_df.select("rescued_payload", "rescue_reason")
            .dropna(subset="rescue_reason")
            .collect()
        )
        too_deep_reasons = dict.fromkeys(
            [nested("d1100", 1_100, "7"), DEEP_DUPLICATE_KEY_PAYLOAD],
            "too_deep_for_a_variant",
        )
        assert rescue_reasons == {
            **too_deep_reasons,
            LONG_KEY_PAYLOAD: "members_without_columns",
            **REJECTED_PAYLOADS,
        }

    def test_payload_exceeding_max_fields_is_rescued_and_stored_once(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(inferred_table, "MAX_FIELDS", 16)
        wide_payload = json.dumps({"usual": 0} | {f"junk{i}": i for i in range(40)})
        batch_df = create_df(
            spark,
            RAW_FEED_SCHEMA,
            [
                (0, at("2024-01-01"), wide_payload),
                (1, at("2024-01-01"), '{"usual": 1}'),
            ],
        )
        for _ in range(2):
            EvolvingTable(spark, str(tmp_path)).append(batch_df, "topic-0")
        result_df = (
            EvolvingTable(spark, str(tmp_path))
            .read()
            .select("usual", "rescued_payload", "rescue_reason")
        )
        assert to_multiset(result_df) == to_multiset(
            [(0, wide_payload, "members_without_columns"), (1, None, None)]
        )

    def test_wide_payload_does_not_block_schema_evolution(self, land):
        land(json.dumps({f"junk{i}": i for i in range(1_200)}), '{"known": 1}')
        result_df = land('{"known": "now text", "late": 7}')
        assert len(result_df.columns) == 1_203
        assert to_multiset(
            result_df.select("junk1199", "known", "late")
        ) == to_multiset(
            [(1_199, None, None), (None, "1", None), (None, "now text", 7)]
        )

    def test_colliding_field_names_get_unique_columns(self, land):
        payloads = ['{"timeStamp": 1}', '{"timestamp": 2}', '{"a.b": 3}', '{"a`b": 4}']
        payloads += ['{"a/b": 5}', '{"feed_seq": 6}', '{"": 7}']
        result_df = land(*payloads).drop("rescued_payload")
        assert result_df.columns == [
            "timeStamp",
            "timestamp_2",
            "a_b",
            "a_b_2",
            "a_b_3",
            "feed_seq_2",
            "field",
        ]
        assert [
            row[name]
            for row, name in zip(records(result_df), result_df.columns, strict=True)
        ] == [1, 2, 3, 4, 5, 6, 7]

    def test_sample_feed_is_fully_ingested_and_matches_batch_inference(
        self, spark, small_data
    ):
        feed_df = read_table(spark, small_data, "raw_feed")
        streamed_df = get_jobs_in_area("streams")["stream_schema_evolution"](
            spark, small_data
        )
        batch_df = infer_table(feed_df)
        assert streamed_df.dtypes == batch_df.dtypes
        assert to_multiset(streamed_df) == to_multiset(batch_df)
        assert set(streamed_df.dtypes) >= {
            ("version", "bigint"),
            ("elapsed_ms", "double"),
            ("retried", "boolean"),
        }

        rows_by_seq = {row["feed_seq"]: row for row in records(streamed_df)}
        for record in records(feed_df):
            row = rows_by_seq.pop(record["feed_seq"])
            document = {} if row["id"] is None else json.loads(record["payload"])
            assert row["rescued_payload"] == (None if document else record["payload"])
            assert (row["version"], row["message"]) == (
                document.get("_version_"),
                document.get("message"),
            )
            assert (row["http"] or {}).get("status") == document.get("http", {}).get(
                "status"
            )
        assert not rows_by_seq
