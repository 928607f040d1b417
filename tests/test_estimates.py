"""Tests that compare sketch estimates and samples with exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import to_multiset, records, sql
from tidemark.functions.log_lines import indexing_delay
from tidemark.operators import feed, sketches
from tidemark.plans.feed import jobs
from tidemark.sources.tables import read_table


@pytest.fixture(scope="module", params=["awkward_data", "large_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def changes(spark, data_dir):
    columns = [
        "id",
        "shard",
        "doc_version",
        "indexed_at",
        "file_name",
        "time_stamp",
        indexing_delay().alias("delay"),
    ]
    return records(read_table(spark, data_dir, "doc_changes").select(*columns))


def test_distinct_counts_are_within_five_percent(spark, data_dir, changes):
    by_day = defaultdict(list)
    for change in changes:
        by_day[change["indexed_at"].date()].append(change)
    report = records(jobs.approx_distinct_daily(spark, data_dir))
    assert {row["indexed_day"]: row["deliveries"] for row in report} == {
        day: len(rows) for day, rows in by_day.items()
    }
    for row in report:
        day_rows = by_day[row["indexed_day"]]
        week_rows = [
            change
            for offset in range(7)
            for change in by_day.get(row["indexed_day"] - timedelta(offset), [])
        ]
        daily_metrics = {
            "documents": (day_rows, "id"),
            "files": (day_rows, "file_name"),
            "time_keys": (day_rows, "time_stamp"),
        }
        for name, (rows, column) in {
            **daily_metrics,
            "documents_7d": (week_rows, "id"),
        }.items():
            exact = len({change[column] for change in rows} - {None})
            assert abs(row[name] - exact) <= max(2, 0.05 * exact)


def test_distinct_counts_are_unaffected_by_duplicates_or_row_order(spark, data_dir):
    changes_df = read_table(spark, data_dir, "doc_changes")
    shuffled_df = changes_df.union(changes_df.sample(0.3, seed=1)).repartition(5)
    expected_df, actual_df = (
        sketches.estimate_distinct_by_day(df).drop("deliveries")
        for df in (changes_df, shuffled_df)
    )
    assert to_multiset(expected_df) == to_multiset(actual_df)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir, changes):
    report = records(jobs.approx_delay_percentiles(spark, data_dir))
    changes_with_delay = [change for change in changes if change["delay"] is not None]
    assert {row["shard"] for row in report} == {
        change["shard"] for change in changes_with_delay
    }
    for row in report:
        delays = sorted(
            change["delay"]
            for change in changes_with_delay
            if change["shard"] == row["shard"]
        )
        assert row["timed_rows"] == len(delays)
        for name, quantile in sketches.DELAY_QUANTILES.items():
            min_rank = max(1, math.floor((quantile - 0.005) * len(delays)))
            max_rank = min(len(delays), math.ceil((quantile + 0.005) * len(delays)))
            assert delays[min_rank - 1] <= row[name] <= delays[max_rank - 1]


def test_hot_keys_include_all_frequent_values_and_no_rare_ones(
    spark, data_dir, changes
):
    exact = Counter(
        (field, change[field])
        for change in changes
        for field in ("id", "file_name", "time_stamp")
    )
    estimates = {
        (field, value): count
        for field, value, count in jobs.approx_hot_keys(spark, data_dir).collect()
    }
    assert {
        key
        for key, count in exact.items()
        if key[1] is not None and count >= 0.003 * len(changes)
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert key[1] is not None
        assert exact[key] >= 0.002 * len(changes)
        assert abs(estimate - exact[key]) <= 0.001 * len(changes)


def test_membership_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, changes
):
    stored_keys = {
        key for (key,) in sql(data_dir, "SELECT row_key FROM tracker_rows")[1]
    }
    results = records(jobs.approx_tracker_membership(spark, data_dir))
    delivery_counts = Counter(
        "null" if change["time_stamp"] is None else change["time_stamp"]
        for change in changes
    )
    assert {row["row_key"]: row["deliveries"] for row in results} == delivery_counts
    assert all(row["maybe_stored"] for row in results if row["row_key"] in stored_keys)
    false_positive_flags = [
        row["maybe_stored"] for row in results if row["row_key"] not in stored_keys
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_saved_membership_filter_is_much_smaller_than_raw_keys(
    spark, large_data, tmp_path
):
    jobs.approx_tracker_membership(spark, large_data, output=str(tmp_path / "filter"))
    ((key_bytes,),) = sql(large_data, "SELECT sum(strlen(row_key)) FROM tracker_rows")[
        1
    ]
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").glob("*.parquet"))
        < key_bytes / 6
    )


def test_sample_matches_fraction_and_keeps_full_document_histories(
    spark, data_dir, changes
):
    sample = records(jobs.feed_document_sample(spark, data_dir))
    sampled_ids = {row["id"] for row in sample}
    expected = {
        (change["shard"], change["doc_version"])
        for change in changes
        if change["id"] in sampled_ids
    }
    assert sorted((row["shard"], row["doc_version"]) for row in sample) == sorted(
        expected
    )
    for shard in {None, *(change["shard"] for change in changes)}:
        ids = {change["id"] for change in changes if shard in (None, change["shard"])}
        assert abs(len(ids & sampled_ids) - 0.05 * len(ids)) <= math.sqrt(len(ids)) + 1


def test_sample_membership_is_stable_when_rows_are_added(spark):
    ids_df = spark.range(2_000).selectExpr("string(id) AS id")
    initial_sample = to_multiset(
        feed.sample_documents(ids_df.filter("int(id) < 500"), 0.3)
    )
    assert {
        row
        for row in to_multiset(feed.sample_documents(ids_df, 0.3))
        if int(row[0]) < 500
    } == set(initial_sample)
