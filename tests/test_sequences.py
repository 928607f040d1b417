"""Tests for sliced window operations against a pure-Python reference implementation."""

from __future__ import annotations

from collections import Counter
from itertools import groupby
from random import Random

import pytest

from tests.support import to_multiset, create_df, records
from tidemark.operators.sequences import OrderedGroups

SCHEMA = "name string, step bigint, value string"


def make_rows(num_duplicates):
    rng = Random(1)
    names = rng.choices(
        ["hot", None, "", "😀", *map(str, range(20))],
        weights=[20, 10, 3, 3, *[1] * 20],
        k=400,
    )
    rows = [
        (name, step - 200, rng.choice([None, None, None, str(step)]))
        for step, name in enumerate(names)
    ]
    rows += [
        ("hot", None, "first"),
        *[rows[7]] * num_duplicates,
        *(rng.sample(rows, 40) if num_duplicates else []),
    ]
    return rng.sample(rows, len(rows))


def reference_sequence_rows(rows, grouped):
    def get_group_key(row):
        return repr(row[0]) if grouped else ""

    sorted_rows = sorted(
        set(rows), key=lambda row: (get_group_key(row), row[1] is not None, row[1] or 0)
    )
    for _, group_rows in groupby(sorted_rows, get_group_key):
        group_rows = list(group_rows)
        values = [value for _, _, value in group_rows]
        for index, row in enumerate(group_rows):
            preceding_non_null = [
                value for value in values[:index] if value is not None
            ]
            following = values[index + 1 :]
            yield *row, index + 1, (
                preceding_non_null[-1] if preceding_non_null else None
            ), following[:1], following[:3]


@pytest.mark.parametrize(
    ("group", "slice_rows", "copies"),
    [
        ("name", 1_000, 0),
        ("name", 1_000, 50),
        ("name", 1, 0),
        ("name", 30, 1),
        ("name", 30, 300),
        (None, 1_000, 50),
        (None, 2, 0),
        (None, 50, 300),
    ],
)
def test_results_are_independent_of_slice_boundaries(spark, group, slice_rows, copies):
    rows = make_rows(copies)
    sequences = OrderedGroups(
        create_df(spark, SCHEMA, rows),
        group,
        ["step"],
        drop_copies=copies > 0,
        slice_rows=slice_rows,
    )
    annotated = (
        sequences.with_position("place")
        .with_last_known("value", "known")
        .with_following("value", 1, "next")
        .with_following("value", 3, "ahead")
    )
    assert to_multiset(annotated.rows) == to_multiset(
        reference_sequence_rows(rows, grouped=group is not None)
    )


def test_skewed_group_is_split_into_balanced_slices(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS name", "id AS step"
    )
    sliced_df = OrderedGroups(df, "name", ["step"], slice_rows=1_000)._rows
    slice_sizes = Counter(
        row["_slice"] for row in records(sliced_df.filter("name = 'hot'"))
    )
    assert sum(slice_sizes.values()) == 20_000
    assert max(slice_sizes.values()) < 2_500
