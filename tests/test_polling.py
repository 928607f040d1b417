"""Tests for topic polling, pagination and persisted cursors."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array

from tests.support import at, to_multiset, create_df, records
from tidemark.batch import polling
from tidemark.functions import predicates
from tidemark.functions.timestamps import instant_literal
from tidemark.operators.pages import fetch_topic_page
from tidemark.operators.topics import Topic, select_topic_fields
from tidemark.plans.topics import jobs
from tidemark.sources.stores import CURSOR_SCHEMA, open_cursor_table


@pytest.fixture
def changes(spark):
    keys = [("a", 1), ("a", 2), ("a", 3), ("a", 3), ("a", 4), ("b", 5)]
    rows = [
        (shard, version, at(f"2024-01-0{version}"), f"line {version}")
        for shard, version in keys
    ]
    return create_df(
        spark,
        "shard string, doc_version bigint, indexed_at timestamp_ntz, message string",
        rows,
    )


@pytest.fixture
def positions(spark, tmp_path):
    table = open_cursor_table(spark, str(tmp_path / "cursors"))
    table.load(create_df(spark, CURSOR_SCHEMA, [("other", "a", 99)]))
    return table


def collect_sorted_keys(df):
    return sorted(tuple(row) for row in df.select("shard", "doc_version").collect())


def test_poll_delivers_each_change_once_and_redelivers_after_rewind(
    changes, positions, tmp_path
):
    def poll():
        return collect_sorted_keys(
            polling.poll_topic(
                changes, Topic("t"), positions, str(tmp_path / "pages"), page_rows=2
            )
        )

    assert poll() == [("a", 2), ("a", 3), ("b", 5)]
    assert poll() == [("a", 4)]
    assert poll() == []
    assert to_multiset(positions.read()) == to_multiset(
        [("other", "a", 99), ("t", "a", 4), ("t", "b", 5)]
    )

    since = instant_literal("2024-01-04 00:00:00")
    cursor_updates_df = polling.rewind_topics(changes, positions, since)
    assert to_multiset(cursor_updates_df) == to_multiset(
        [("other", "a", 99, 3, 1), ("t", "a", 4, 3, 1), ("t", "b", 5, 4, 1)]
    )
    assert (
        polling.rewind_topics(changes, positions, since)
        .filter("new_cursor <> old_cursor OR reopened > 0")
        .isEmpty()
    )
    assert poll() == [("a", 4), ("b", 5)]


def test_failed_page_write_does_not_advance_cursors(changes, positions, tmp_path):
    (tmp_path / "a-file").touch()
    with pytest.raises(Exception, match="a-file"):
        polling.poll_topic(changes, Topic("t"), positions, str(tmp_path / "a-file"))
    assert to_multiset(positions.read()) == to_multiset([("other", "a", 99)])


def test_drain_paginates_like_polling_and_clears_backlog(changes, positions, tmp_path):
    def drain():
        return polling.drain_topic(
            changes, Topic("t"), positions, str(tmp_path / "drained"), page_rows=2
        )

    assert to_multiset(polling.summarize_polls(drain())) == to_multiset(
        [("a", 1, 2, 2, 3), ("a", 2, 1, 4, 4), ("b", 1, 1, 5, 5)]
    )
    assert drain().isEmpty()


@pytest.mark.parametrize("page_rows", [1, 7, 500, 5_000])
def test_page_contains_exactly_the_lowest_versions(spark, page_rows):
    version_expr = "int(id / 3) * int(id / 3) AS doc_version"
    feed_df = spark.range(9_000).selectExpr("'s' AS shard", version_expr)
    page_df = fetch_topic_page(
        feed_df,
        Topic("t"),
        create_df(spark, CURSOR_SCHEMA, [("t", "s", -1)]),
        page_rows,
    )
    assert collect_sorted_keys(page_df) == [
        ("s", i * i) for i in range(min(page_rows, 3_000))
    ]


def test_page_search_expands_window_across_version_gaps(spark):
    version_expr = (
        "IF(id < 20000, 4000000000000000000, 9223372036854745808) + id AS doc_version"
    )
    feed_df = spark.range(30_000, numPartitions=2).selectExpr(
        "'s' AS shard", version_expr, "id % 5000 = 4999 AS is_rare"
    )
    page_df = fetch_topic_page(
        feed_df, Topic("t", "is_rare"), create_df(spark, CURSOR_SCHEMA, []), 7
    )
    assert collect_sorted_keys(page_df) == collect_sorted_keys(
        feed_df.filter("is_rare")
    )


def test_multi_topic_poll_resumes_from_saved_cursors(spark, awkward_data, tmp_path):
    def poll(subdir, page_rows):
        return records(
            jobs.advance_cursors(
                spark, awkward_data, page_rows, str(tmp_path / subdir)
            ).drop("delivered")
        )

    poll("twice", 10)
    assert to_multiset(poll("twice", 10)) == to_multiset(poll("once", 20))


@pytest.mark.parametrize(
    ("fields", "columns"),
    [
        ("*", ["indexed_at", "message"]),
        (" message,message , nope", ["message"]),
        (["Message"], []),
        ("", []),
    ],
)
def test_field_list_selects_expected_columns(changes, fields, columns):
    assert select_topic_fields(changes, fields).columns == [
        "shard",
        "doc_version",
        *columns,
    ]


def test_topic_query_can_filter_on_unselected_fields(changes):
    assert collect_sorted_keys(
        Topic("t", "message = 'line 5'", "indexed_at").select(changes)
    ) == [("b", 5)]


def test_predicates_are_false_for_nulls_and_match_text_literally(spark):
    df = create_df(
        spark,
        "text string, tags array<string>",
        [(None, None), ("A.C (é", [None]), ("abc (É", ["x"])],
    )
    conditions = [
        predicates.is_in("text", "abc (É"),
        predicates.starts_with("text", "a_"),
        predicates.contains("text", "a.c (é", ignore_case=True),
        predicates.contains("text", "c (é", ignore_case=True),
        predicates.in_range("text", "A", "B"),
        predicates.holds("tags", "x"),
    ]
    assert [
        row["results"]
        for row in records(df.select(array(*conditions).alias("results")))
    ] == [
        [False, False, False, False, False, False],
        [False, False, True, True, True, False],
        [True, False, False, False, False, True],
    ]
