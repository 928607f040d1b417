"""Tests for model accuracy on held-out data and on injected synthetic patterns."""

from __future__ import annotations

import re
from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.support import at, to_multiset, create_df, records, sql
from tidemark.functions.log_lines import SEVERITIES
from tidemark.functions.timestamps import instant_literal
from tidemark.models.anomalies import detect_anomalies
from tidemark.models.replay_risk import ReplayRiskModel
from tidemark.models.severity import SeverityModel
from tidemark.models.templates import WILDCARD, mine_templates
from tidemark.models.volume import forecast_volume
from tidemark.plans.learning import jobs
from tidemark.sources.stores import REPLAY_SCHEMA
from tidemark.sources.tables import read_table

MESSAGE_SCHEMA = "message string, severity string"
CHANGE_SCHEMA = (
    "id string, doc_version bigint, shard string, indexed_at timestamp_ntz, "
    "time_stamp string, severity string, host string"
)
WORDS = ["amber", "birch", "cobalt", "dune", "ember"]


def mean(values):
    values = list(values)
    return sum(values) / len(values)


class TestSeverity:
    def test_holdout_predictions_are_accurate_and_calibrated(self, spark, small_data):
        predictions = records(jobs.severity_prediction(spark, small_data))
        labelled = [row for row in predictions if row["severity"] in SEVERITIES]
        assert len(labelled) > 1_000
        accuracy = mean(
            row["severity"] == row["predicted_severity"] for row in labelled
        )
        assert accuracy >= 0.85
        assert abs(mean(row["confidence"] for row in labelled) - accuracy) < 0.04
        assert all(0 <= row["confidence"] <= 1 for row in predictions)

    def test_prediction_uses_full_message_and_ignores_label(self, spark):
        train_rows = [
            ("all fine", "INFO"),
            ("disk broke 7", "FATAL"),
            ("disk broke", "fatal"),
        ] * 5
        model = SeverityModel.fit(create_df(spark, MESSAGE_SCHEMA, train_rows))
        test_rows = [
            ("x " * 20_000 + "broke", "INFO"),
            ("fine", "FATAL"),
            (None, "WARN"),
            ("", None),
        ]
        long_pred, fine_pred, null_pred, empty_pred = (
            row[2:]
            for row in model.predict(
                create_df(spark, MESSAGE_SCHEMA, test_rows)
            ).collect()
        )
        assert (long_pred[0], fine_pred[0]) == ("FATAL", "INFO")
        assert null_pred == empty_pred

    @pytest.mark.parametrize(
        ("examples", "answer"),
        [([], None), ([("x", "junk")], None), ([(None, "WARN")], "WARN")],
    )
    def test_handles_empty_or_minimal_training_data(self, spark, examples, answer):
        model = SeverityModel.fit(create_df(spark, MESSAGE_SCHEMA, examples))
        assert (
            model.predict(create_df(spark, MESSAGE_SCHEMA, [("y", None)]))
            .first()
            .predicted_severity
            == answer
        )


class TestReplayRisk:
    def test_holdout_scores_meet_auc_and_calibration_thresholds(
        self, spark, large_data
    ):
        scored = sorted(
            records(jobs.replay_risk_scores(spark, large_data)),
            key=lambda row: row["risk"],
        )
        pending_ranks = [rank for rank, row in enumerate(scored) if row["is_pending"]]
        concordant_pairs = sum(pending_ranks) - sum(range(len(pending_ranks)))
        assert (
            concordant_pairs / (len(pending_ranks) * (len(scored) - len(pending_ranks)))
            >= 0.8
        )
        assert (
            abs(mean(row["risk"] for row in scored) - len(pending_ranks) / len(scored))
            < 0.03
        )

    def test_status_flags_do_not_leak_into_prediction(self, spark):
        day = at("2024-01-01")
        flags = {"a": "0", "b": "1"}
        train_rows = [
            (f"/logs/{service}/{n}.log", None, day, flags[service], "1")
            for n in range(30)
            for service in flags
        ]
        model = ReplayRiskModel.fit(create_df(spark, REPLAY_SCHEMA, train_rows))
        test_rows = [
            ("/logs/a/x", None, day, "1", "1"),
            ("/logs/a/y", None, day, "0", ""),
        ]
        test_rows += [("/logs/b/z", "kb=-5", day, "0", "0")]
        done_risk, pending_risk, other_risk = (
            row.risk
            for row in model.predict(
                create_df(spark, REPLAY_SCHEMA, test_rows)
            ).collect()
        )
        assert done_risk == pending_risk > 0.5 > other_risk

    @pytest.mark.parametrize(("flags", "risk"), [("", 0.5), ("11", 0.25), ("00", 0.75)])
    def test_falls_back_to_base_rate_without_both_classes(self, spark, flags, risk):
        train_df = create_df(
            spark,
            REPLAY_SCHEMA,
            [(str(n), None, None, flag, None) for n, flag in enumerate(flags)],
        )
        test_df = create_df(spark, REPLAY_SCHEMA, [("", "", None, "", "")])
        assert ReplayRiskModel.fit(train_df).predict(test_df).first().risk == risk


class TestVolume:
    def test_forecast_outperforms_mean_baseline(self, spark, large_data):
        hourly_query = "SELECT shard, date_trunc('hour', indexed_at), count(DISTINCT doc_version) FROM doc_changes"
        actual = {
            (shard, hour): change_count
            for shard, hour, change_count in sql(
                large_data, f"{hourly_query} GROUP BY ALL"
            )[1]
        }
        baseline = Counter()
        for (shard, hour), change_count in actual.items():
            baseline[shard] += change_count / 552 if hour < at("2024-01-24") else 0
        forecast = records(jobs.feed_volume_forecast(spark, large_data))
        assert len(forecast) == 168 * len(baseline)
        assert all(
            row["actual_changes"] == actual.get((row["shard"], row["hour_start"]), 0)
            for row in forecast
        )
        total_abs_error = sum(
            abs(row["forecast"] - row["actual_changes"]) for row in forecast
        )
        assert total_abs_error <= 0.85 * sum(
            abs(baseline[row["shard"]] - row["actual_changes"]) for row in forecast
        )

    def test_forecast_ignores_future_changes_and_duplicates(self, spark, awkward_data):
        changes_df = read_table(spark, awkward_data, "doc_changes")
        start = instant_literal("2024-01-16 00:00:00")
        history_df = changes_df.filter(col("indexed_at") < start).dropDuplicates(
            ["shard", "doc_version"]
        )
        forecast_df = forecast_volume(changes_df, start).drop("actual_changes")
        assert to_multiset(forecast_df) == to_multiset(
            forecast_volume(history_df, start).drop("actual_changes")
        )
        assert all(0 <= row["forecast"] < float("inf") for row in records(forecast_df))


def test_detects_injected_anomalies_without_false_positives(spark):
    rng, start, rows = Random(3), at("2024-01-01"), []
    injected = {
        ("a", 50): "volume_spike",
        ("b", 100): "volume_drop",
        ("c", 150): "error_surge",
        ("a", 200): "slow_indexing",
    }
    for host, hour in ((host, hour) for host in "abc" for hour in range(21 * 24)):
        finding = injected.get((host, hour))
        baseline = (30 if hour % 24 < 12 else 12) + rng.randint(-3, 3)
        for _ in range(
            {"volume_spike": 5 * baseline, "volume_drop": 0}.get(finding, baseline)
        ):
            indexed_at = start + timedelta(hours=hour, seconds=rng.randrange(3_600))
            delay = rng.uniform(1, 5) * (200 if finding == "slow_indexing" else 1)
            logged_at = indexed_at - timedelta(seconds=delay)
            severity = (
                "ERROR"
                if rng.random() < (0.9 if finding == "error_surge" else 0.1)
                else None
            )
            rows.append(
                (
                    str(len(rows)),
                    len(rows),
                    "s",
                    indexed_at,
                    logged_at.isoformat(),
                    severity,
                    host,
                )
            )
    rows += [rows[0]] * 500 + [("x", -1, "s", start, "junk", "", None)]
    anomalies = records(
        detect_anomalies(create_df(spark, CHANGE_SCHEMA, rows)).filter("is_anomaly")
    )
    detected = {
        (row["host"], (row["hour_start"] - start) // timedelta(hours=1)): row[
            "findings"
        ]
        for row in anomalies
    }
    assert detected == {key: [finding] for key, finding in injected.items()}


def test_detects_host_outage_and_feed_wide_outage(spark):
    rng = Random(4)
    start = at("2024-01-01")
    hours = 21 * 24
    rows = []
    outage_hours = {("a", hour) for hour in range(hours - 40, hours)} | {
        (host, h) for host in "abc" for h in range(200, 206)
    }
    for host, hour in sorted(
        {(host, hour) for host in "abc" for hour in range(hours)} - outage_hours
    ):
        for _ in range(20 + rng.randint(-2, 2)):
            rows.append(
                (
                    str(len(rows)),
                    len(rows),
                    "s",
                    start + timedelta(hours=hour),
                    None,
                    None,
                    host,
                )
            )
    rows.append(("stray", -1, "s", at("9999-01-01"), None, None, "other"))
    anomalies = records(
        detect_anomalies(create_df(spark, CHANGE_SCHEMA, rows)).filter(
            "is_anomaly AND host <> 'other'"
        )
    )
    detected = {
        (row["host"], (row["hour_start"] - start) // timedelta(hours=1)): row[
            "findings"
        ]
        for row in anomalies
    }
    assert detected == dict.fromkeys(outage_hours, ["volume_drop"])


def test_twenty_day_outage_is_reported_as_single_finding(spark):
    start = at("2024-01-01")
    hours = [*range(48), *range(22 * 24, 24 * 24)]
    rows = [
        (str(hour), hour, "s", start + timedelta(hours=hour), None, None, "a")
        for hour in hours
    ]
    anomalies_df = detect_anomalies(create_df(spark, CHANGE_SCHEMA, rows)).filter(
        "is_anomaly"
    )
    expected = [(None, at("2024-01-03"), 20 * 24, ["feed_outage"])]
    assert to_multiset(
        anomalies_df.select("host", "hour_start", "hours", "findings")
    ) == to_multiset(expected)


class TestTemplates:
    def test_recovers_known_templates(self, spark):
        stack_frames = "".join(
            f"\n\tat {module}.{method}.run(line 7)"
            for module in WORDS
            for method in WORDS
        )
        expected = {
            f"pool {a} sent {len(a)} jobs to {b}": "pool <*> sent # jobs to <*>"
            for a in WORDS
            for b in WORDS
        }
        expected |= {f"disk {state}": f"disk {state}" for state in ("full", "empty")}
        expected |= {word: word for word in WORDS}
        expected |= {
            f"crash 0x1f{stack_frames}\nend": "crash #\n\tat <*>.<*>.run(line #)\nend",
            None: "",
            "": "",
        }
        documents_df = create_df(spark, "id int, message string", enumerate(expected))
        assignments = sorted(
            records(mine_templates(documents_df)), key=lambda row: row["id"]
        )
        assert [row["template"] for row in assignments] == list(expected.values())
        assert (assignments[0]["template_documents"], assignments[0]["needle"]) == (
            25,
            " jobs to ",
        )

    def test_top_templates_cover_most_messages_and_each_message_matches_its_template(
        self, spark, small_data
    ):
        messages = dict(
            sql(small_data, "SELECT id, coalesce(message, '') FROM log_docs")[1]
        )
        assignments = records(jobs.message_template_mining(spark, small_data))
        assert sorted(row["id"] for row in assignments) == sorted(messages)
        template_counts = Counter(row["template"] for row in assignments)
        assert sum(count for _, count in template_counts.most_common(40)) > 0.9 * len(
            messages
        )
        for row in assignments:
            first_line = re.escape(row["template"].split("\n")[0])
            pattern = first_line.replace(re.escape(WILDCARD), r"\w+").replace(
                r"\#", r"[\w#]+"
            )
            assert re.fullmatch(pattern, re.split(r"[\r\n]", messages[row["id"]])[0])
            assert row["needle"] in messages[row["id"]]
            assert row["template_documents"] == template_counts[row["template"]]
