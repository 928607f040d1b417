"""Tests for converting nested JSON to a typed table, checked against a plain Python traversal of synthetic payloads."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from tests.plain_json import (
    ADVERSARIAL_PAYLOADS,
    REJECTED_PAYLOADS,
    parse_json_object,
    nested,
    infer_value_type,
    walk,
)
from tests.support import to_multiset, create_df, records, sql
from tidemark.batch.nesting import write_nested_table
from tidemark.operators import documents, inferred_table
from tidemark.plans.documents.jobs import json_nested_table

pytestmark = pytest.mark.usefixtures("deep_recursion")

SCALAR_TYPES = ("string", "bigint", "double", "boolean")
PAYLOADS = [
    '{"a": 1, "a": {"x": 1, "x": [2]}, "A": true, "": {}, "~/": [], "a.b": null, "`": "\\u00e9"}',
    '{"n": [1, 2.5, null], "big": 9223372036854775807, "bigger": 9223372036854775808, "m": [[1], [], [null]]}',
    '{"mixed": "1", "list": [{"k": 1}, {"K": {"deep": [[["x"]]]}}, {}], "whole": 1.0, "0": {"1": 2}}',
    '{"mixed": 1, "list": [], "odd": [1, "1", {"b": null}, [true]], "~*": 1}',
    '{"mixed": {"hidden": [1]}, "only_null": [null], "deep": '
    + '{"d": [' * 20
    + "7"
    + "]}" * 20
    + "}",
    *["{}", None, "[1]", '{"cut": ', '{"a": 1} junk'],
]


def expected_values(changes):
    parsed = {
        (shard, version): parse_json_object(payload)
        for shard, version, payload in changes
    }
    types_by_field = defaultdict(set)
    for _, field, value in (
        entry for document in parsed.values() for entry in walk(document)
    ):
        types_by_field[field].add(infer_value_type(value))
    mixed_type_fields = {
        field for field in types_by_field if len(types_by_field[field]) > 1
    }
    for key, document in parsed.items():
        for path, field, value in walk(document, closed=mixed_type_fields):
            widened_type = (
                "double" if types_by_field[field] == {"bigint", "double"} else "string"
            )
            data_type = (
                widened_type if field in mixed_type_fields else infer_value_type(value)
            )
            is_json = data_type == "string" and not isinstance(value, str)
            typed_value = float(value) if data_type == "double" else value
            scalars = [
                typed_value if data_type == scalar_type and not is_json else None
                for scalar_type in SCALAR_TYPES
            ]
            yield *key, path, data_type, *scalars, (
                canonicalize_json(value) if is_json else None
            )


def canonicalize_json(value):
    """Serialize with all numbers as floats and keys sorted, since JSON has one number type and unordered keys."""
    return json.dumps(json.loads(json.dumps(value), parse_int=float), sort_keys=True)


def actual_values(values_df):
    rows = records(values_df)
    return to_multiset(
        {
            **row,
            "json_value": row["json_value"]
            and canonicalize_json(json.loads(row["json_value"])),
        }
        for row in rows
    )


def test_round_trip_preserves_values_and_types(spark, tmp_path, caplog):
    changes = [("s", version, payload) for version, payload in enumerate(PAYLOADS)]
    feed_df = create_df(
        spark, "shard string, doc_version bigint, payload string", changes * 2
    )
    table_df, layout = write_nested_table(
        feed_df, str(tmp_path / "table"), str(tmp_path / "rejects")
    )
    assert actual_values(layout.values(table_df)) == to_multiset(
        expected_values(changes)
    )
    stored_types = dict(
        spark.read.parquet(str(tmp_path / "table")).select("document.*").dtypes
    )
    assert stored_types["m"] == "array<array<bigint>>"
    assert (
        stored_types["list"]
        == "array<struct<K:struct<deep:array<array<array<string>>>>,k_2:bigint>>"
    )
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 4
    assert "4 payloads were set aside as malformed_json" in caplog.text


def round_trip_nested_table(spark, output_dir, payloads, rejected_payloads=()):
    changes = [
        ("s", version, payload)
        for version, payload in enumerate([*payloads, *rejected_payloads])
    ]
    feed_df = create_df(
        spark, "shard string, doc_version bigint, payload string", changes
    )
    table_df, layout = write_nested_table(
        feed_df, str(output_dir / "table"), str(output_dir / "rejects")
    )
    assert actual_values(layout.values(table_df)) == to_multiset(
        expected_values(changes[: len(payloads)])
    )
    return table_df


def test_deeply_nested_values_round_trip_and_invalid_payloads_are_quarantined(
    spark, tmp_path
):
    payloads = [
        nested(f"d{depth}", depth, "1")
        for depth in (31, 32, 33, 400, 900, 999, 1_000, 1_100)
    ]
    payloads += [nested("widened", 1_100, value) for value in ("1", "2.5")]
    payloads += [
        nested("mixed", 50, '"text"'),
        nested("mixed", 1_300, '["]", "\\"{"]'),
        '{"top": 1}',
    ]
    payloads += [
        nested("top", 1_200, "true"),
        '{"list": ' + "[0, " * 1_150 + "[]" + "]" * 1_150 + "}",
        *ADVERSARIAL_PAYLOADS,
    ]
    table_df = round_trip_nested_table(spark, tmp_path, payloads, REJECTED_PAYLOADS)
    assert table_df.select("document" + ".d32" * 32).dtypes == [("d32", "bigint")]
    assert table_df.select("document" + ".d400" * 32).dtypes == [("d400", "variant")]
    assert (
        dict(
            spark.read.parquet(str(tmp_path / "rejects"))
            .select("payload", "reason")
            .collect()
        )
        == REJECTED_PAYLOADS
    )


def test_dynamic_keys_keep_schema_bounded_without_data_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(inferred_table, "MAX_FIELDS", 16)
    values = [1, 2.5, "x", {"a": [1, {}]}, [True], {"a": "b"}, 7]
    users = [
        {"id": n, "by": {f"user{n % 90}": values[n % 7]}, f"top{n}": [n], "e": {}}
        for n in range(200)
    ]
    table_df = round_trip_nested_table(
        spark, tmp_path, [*map(json.dumps, users), '{"e": {"_no_members": true}}']
    )
    assert {"id", "by"} <= set(table_df.select("document.*").columns)
    assert table_df.schema["document"].dataType.simpleString().count(":") <= 10


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_full_feed_round_trips(spark, request, data):
    data_dir = request.getfixturevalue(data)
    changes = sql(
        data_dir, "SELECT DISTINCT shard, doc_version, payload FROM commit_feed"
    )[1]
    assert actual_values(json_nested_table(spark, data_dir)) == to_multiset(
        expected_values(changes)
    )


def test_duplicate_json_keys_use_last_value_at_any_depth(spark):
    payloads = [
        '{"timeStamp": "first", "timeStamp": "last"}',
        '{"timeStamp": "t", "x": {"a": 1, "a": 2}}',
    ]
    feed_df = create_df(spark, "payload string", [(payload,) for payload in payloads])
    assert to_multiset(
        documents.extract_key(feed_df).select("row_key", "reason")
    ) == to_multiset([("last", None), ("t", None)])
    assert to_multiset(
        documents.json_to_table(feed_df, {"a": (("x", "a"), "bigint")})
    ) == to_multiset([(True, None), (True, 2)])
