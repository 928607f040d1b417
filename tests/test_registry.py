"""Tests for the schema registry, checked against a plain Python traversal of synthetic payloads."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from tests.plain_json import (
    ADVERSARIAL_PAYLOADS,
    REJECTED_PAYLOADS,
    parse_json_object,
    nested,
    infer_value_type,
    walk,
)
from tests.support import at, to_multiset, create_df, sql
from tidemark.plans.streams.jobs import stream_schema_registry
from tidemark.sources.batch_table import Upkeep

pytestmark = pytest.mark.usefixtures("deep_recursion")

FEED_SCHEMA = (
    "indexed_at timestamp_ntz, doc_version bigint, shard string, payload string"
)


def reference_registry(feed_rows):
    changes_by_schema = defaultdict(list)
    for *change, payload in set(feed_rows):
        if (document := parse_json_object(payload)) is not None:
            changes_by_schema[
                frozenset(
                    f"{field} {infer_value_type(value)}"
                    for _, field, value in walk(document)
                )
            ].append(change)
    return to_multiset(
        (*reversed(min(changes)), sorted(schema), len(changes))
        for schema, changes in changes_by_schema.items()
    )


def make_changes(payloads):
    return [
        (at(f"2024-01-0{3 - n % 3}"), n // 2, "ab"[n % 2], payload)
        for n, payload in enumerate(payloads)
    ]


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_registry_matches_reference_for_full_feed(spark, request, data):
    data_dir = request.getfixturevalue(data)
    feed_rows = sql(
        data_dir, "SELECT indexed_at, doc_version, shard, payload FROM commit_feed"
    )[1]
    assert to_multiset(stream_schema_registry(spark, data_dir)) == reference_registry(
        feed_rows
    )
