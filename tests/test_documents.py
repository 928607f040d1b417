"""Tests for JSON serialization and parsing of documents. The malformed records are synthetic."""

from __future__ import annotations

import json
import math
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import awkward
from tests.support import at, to_multiset, create_df, records
from tidemark.operators import documents, schemas
from tidemark.plans.documents import jobs
from tidemark.sources.collection import json_lines_source, scan_collection
from tidemark.sources.tables import read_table

JSON_LIKE = st.text('{}[]",:\\ 0123456789.eE-+atrufnl\n', max_size=12)


def feed(spark, payloads):
    rows = [
        (feed_seq, at("2024-01-01"), payload)
        for feed_seq, payload in enumerate(payloads)
    ]
    return create_df(
        spark, "feed_seq bigint, received_at timestamp_ntz, payload string", rows
    )


def is_strict_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except (TypeError, ValueError):
        return False


def drop_null_fields(record):
    return {name: value for name, value in record.items() if value is not None}


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
def test_json_payload_decodes_to_original_document(spark, request, data):
    data_dir = request.getfixturevalue(data)
    payloads = {
        row["id"]: row["payload"] for row in records(jobs.doc_to_json(spark, data_dir))
    }
    originals = records(read_table(spark, data_dir, "log_docs"))
    assert len(payloads) == len(originals)
    for document in originals:
        expected = drop_null_fields(
            {
                documents.MEMBER_NAMES.get(name, name): value
                for name, value in document.items()
            }
        )
        expected["indexed_at"] = (
            document["indexed_at"].isoformat(timespec="microseconds") + "Z"
        )
        if "http" in expected:
            expected["http"] = drop_null_fields(expected["http"])
        if not math.isfinite(expected.get("elapsed_ms", 0)):
            expected["elapsed_ms"] = json.dumps(expected["elapsed_ms"])
        assert "\n" not in payloads[document["id"]]
        assert json.loads(payloads[document["id"]]) == expected


@settings(max_examples=6)
@given(st.lists(st.tuples(JSON_LIKE, JSON_LIKE), min_size=50, max_size=100))
def test_payload_is_readable_only_if_single_json_object(spark, fragments):
    payloads = [
        *awkward.NON_OBJECT_PAYLOADS,
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "\x01"}',
        '{"a": 1}, 1]',
        "{}",
        ' {"a": [] }\n',
    ]
    for fragment, suffix in fragments:
        payloads += [f'{{"k": {fragment}}}', f'{{"k": 1}}{suffix}', f"{fragment}{{}}"]
    parsed_df = documents.json_to_table(feed(spark, payloads), {})
    assert [row["readable"] for row in records(parsed_df)] == [
        is_strict_json_object(text) for text in payloads
    ]


@pytest.mark.parametrize(
    ("payload", "key", "reason"),
    [
        ('{"timeStamp": "not a date "}', "not a date ", None),
        ('{"timeStamp": ""}', "", None),
        ('{"time\\u0053tamp": "it\'s"}', "it's", None),
        ('{"timeStamp": null}', None, "missing_key"),
        ('{"timestamp": "x", "origin": {"timeStamp": "x"}}', None, "missing_key"),
        ('{"timeStamp": 1704067200}', None, "non_string_key"),
        ('{"timeStamp": ["x"]}', None, "non_string_key"),
        ('{"timeStamp":', None, "malformed_json"),
    ],
)
def test_extract_key_returns_key_or_rejection_reason(spark, payload, key, reason):
    (row,) = records(documents.extract_key(feed(spark, [payload])))
    assert (row["row_key"], row["reason"]) == (key, reason)


def test_default_key_applies_only_when_key_is_missing(spark):
    keyed_df = documents.extract_key(
        feed(spark, ["{}", '{"timeStamp": 1}', "[]"]), missing_key="null"
    )
    assert [row["row_key"] for row in records(keyed_df)] == ["null", None, None]


def test_accepted_and_quarantined_records_are_written_separately(
    spark, awkward_data, tmp_path
):
    jobs.quarantine_bad_records(spark, awkward_data, output=str(tmp_path))
    accepted_df, rejected_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("accepted", "quarantine")
    )
    assert accepted_df.filter("row_key IS NULL").isEmpty()
    assert rejected_df.filter("reason IS NULL").isEmpty()
    written_df = accepted_df.union(rejected_df).select("feed_seq", "payload")
    assert to_multiset(written_df) == to_multiset(
        read_table(spark, awkward_data, "raw_feed").select("feed_seq", "payload")
    )


def test_rejects_unsupported_declared_type(spark):
    with pytest.raises(ValueError, match="expected one of"):
        documents.json_to_table(feed(spark, []), {"when": ("timeStamp", "timestamp")})


def test_schema_inference_widens_numbers_and_falls_back_to_string(spark):
    payloads = [
        '{"z": 1, "a": "x", "none": null}',
        '{"z": 2.5, "tags": ["p"]}',
        '{"a": ["y"], "A": true}',
    ]
    assert to_multiset(schemas.infer_schema(feed(spark, payloads))) == to_multiset(
        [
            ("z", "double", 2, True),
            ("a", "string", 2, True),
            ("A", "boolean", 1, False),
            ("tags", "array", 1, False),
            ("none", "string", 0, False),
        ]
    )


def test_schema_drift_detects_integers_by_literal_syntax(spark):
    literals = {
        "huge": "9" * 45,
        "wide": "-" + "9" * 20,
        "whole": "100.0",
        "power": "1e45",
        "long": "9" * 20 + ".0",
    }
    payload = (
        "{" + ", ".join(f'"{name}": {text}' for name, text in literals.items()) + "}"
    )
    types = {
        row["field_name"]: row["json_type"]
        for row in records(schemas.detect_schema_drift(feed(spark, [payload])))
    }
    assert [name for name in literals if types[name] == "integer"] == ["huge", "wide"]


@pytest.mark.parametrize("line", ['{"id": "cut sh', '{"id": "a", "doc_version": "x"}'])
def test_scan_fails_on_malformed_json_line(spark, tmp_path: Path, line):
    (tmp_path / "part.json").write_text(f'{{"id": "fine", "doc_version": 2}}\n{line}\n')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        scan_collection(
            spark, json_lines_source(str(tmp_path), "id string, doc_version bigint")
        ).collect()
