"""Tests for skew-resistant joins and connected components, checked against plain Python results."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.support import (
    at,
    to_multiset,
    create_df,
    max_partition_fraction,
    physical_plan,
    records,
    count_scanned_rows,
)
from tidemark.operators import components, joins
from tidemark.sources import filesystem


@pytest.mark.parametrize("listed", [1_000, 2])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_preserves_join_result(spark, low_limits, monkeypatch, how, listed):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", listed)
    keys = ["hot"] * 100 + [None] * 60 + ["unknown"] * 40 + [str(i) for i in range(30)]
    lookup = {"hot": 1, "3": 2, "unused": 3}
    df = create_df(spark, "key string", [(key,) for key in keys]).repartition(5)
    assert set(joins.find_hot_keys(df, "key")) == {"hot", None, "unknown"}
    joined_df = joins.salted_lookup_join(
        df, create_df(spark, "key string, value int", lookup.items()), "key", how
    )
    assert to_multiset(joined_df) == to_multiset(
        (key, lookup.get(key)) for key in keys if how == "left" or key in lookup
    )


def test_salting_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(900_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    lookup_df = session.range(-1, 900_000).withColumnRenamed("id", "key").hint("merge")
    joined_df = joins.salted_lookup_join(df, lookup_df, "key").selectExpr(
        "key", "spark_partition_id() AS task"
    )
    partition_sizes = [
        row["count"]
        for row in records(joined_df.filter("key = -1").groupBy("task").count())
    ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 150_000


def test_all_hot_keys_are_salted_when_max_hot_keys_is_exceeded(
    unbroadcast, low_limits, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    df = unbroadcast.range(6_000, numPartitions=32).selectExpr("id % 6 AS key")
    joined_df = joins.salted_lookup_join(df, unbroadcast.range(10).toDF("key"), "key")
    tasks_per_key = records(
        joined_df.selectExpr("key", "spark_partition_id() AS task")
        .distinct()
        .groupBy("key")
        .count()
    )
    assert joined_df.count() == 6_000
    assert len(tasks_per_key) == 6 and all(row["count"] > 1 for row in tasks_per_key)


@pytest.mark.parametrize("limit", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_broadcast_if_small_respects_size_limits(spark, monkeypatch, limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def build_join():
        return session.range(1_000).join(
            joins.broadcast_if_small(session.range(100)), "id"
        )

    assert "BroadcastHashJoin" in physical_plan(build_join())
    monkeypatch.setattr(joins, limit, 99)
    assert "BroadcastHashJoin" not in physical_plan(build_join())
    assert build_join().count() == 100


def test_broadcast_if_small_preserves_values(spark):
    df = spark.range(3).selectExpr(
        "if(id > 0, struct(id, array(id)), NULL) AS `a.b`", "timestamp_ntz'1500-01-01'"
    )
    assert joins.broadcast_if_small(df).exceptAll(df).isEmpty()


@pytest.mark.parametrize("n_rows", [0, 2])
def test_broadcast_if_small_handles_empty_nested_arrays(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "id", "cast(array() AS array<struct<names array<string>>>) AS steps"
    )
    assert to_multiset(joins.broadcast_if_small(df)) == to_multiset(
        (i, []) for i in range(n_rows)
    )


def test_prefilter_handles_small_and_large_batches(spark, monkeypatch):
    table_df = spark.range(10_000)
    batch_df = spark.range(9_990, 10_010)
    assert to_multiset(
        joins.prefilter_by_batch_keys(table_df, batch_df, ["id"])
    ) == to_multiset((i,) for i in range(9_990, 10_000))
    monkeypatch.setattr(joins, "FILTER_WORDS", 100)
    prefiltered_ids = {
        row["id"]
        for row in records(
            joins.prefilter_by_batch_keys(table_df, spark.range(1_000), ["id"])
        )
    }
    assert prefiltered_ids >= set(range(1_000))
    assert len(prefiltered_ids) < 2_500
    assert to_multiset(
        joins.anti_join_batch(table_df, spark.range(1_000), ["id"])
    ) == to_multiset(spark.range(1_000, 10_000))


@pytest.fixture(scope="module")
def spread_table(spark, tmp_path_factory):
    """Return a Parquet table where each key spans two files, with null keys and edge-case path and column names."""
    path = str(tmp_path_factory.mktemp("spread") / "a 100% (é)")
    columns = [
        "nullif(id % 10000, 7) AS key",
        "string(id) AS `a.b`",
        "id AS group",
        "id AS hash",
        "id AS _metadata",
    ]
    spark.range(20_000, numPartitions=40).selectExpr(
        *columns, "id AS _column_0"
    ).write.parquet(path)
    return spark.read.parquet(path)


def test_bloom_filter_scales_with_batch_size(spark):
    unmatched_df = spark.range(-200_000, 0)
    assert (
        joins.prefilter_by_batch_keys(
            unmatched_df, spark.range(300_000), ["id"]
        ).count()
        < 200
    )


def test_oversized_batch_uses_one_bloom_filter_per_file_group(
    spark, spread_table, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 64)
    batch_df = spark.range(0, 10_400, 4).selectExpr("nullif(id, 8) AS key")
    matching_rows = to_multiset(
        spread_table.filter("key IS NULL OR (key % 4 = 0 AND key != 8)")
    )
    prefiltered_rows = to_multiset(
        joins.prefilter_by_batch_keys(spread_table, batch_df, ["key"])
    )
    assert not matching_rows - prefiltered_rows and max(prefiltered_rows.values()) == 1
    assert (prefiltered_rows - matching_rows).total() < 1_500
    assert (
        joins.prefilter_by_batch_keys(
            spread_table.repartition(2), batch_df, ["key"]
        ).count()
        > 15_000
    )

    unmatched_df = joins.anti_join_batch(spread_table, batch_df, ["key"])
    assert unmatched_df.columns == spread_table.columns
    assert to_multiset(unmatched_df) == to_multiset(
        spread_table.filter("key IS NULL OR key % 4 != 0 OR key = 8")
    )


def test_oversized_batch_with_no_matching_keys(spark, spread_table, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 64)
    table_df = spread_table.filter("group < 500").select("hash", "key")
    batch_df = spark.range(-600, 0).toDF("key")
    assert joins.prefilter_by_batch_keys(table_df, batch_df, ["key"]).isEmpty()
    assert to_multiset(
        joins.anti_join_batch(table_df, batch_df, ["key"])
    ) == to_multiset(table_df)


def test_file_groups_scan_each_row_once(spark, spread_table):
    file_group = pmod(xxhash64(filesystem.get_input_file_column(spread_table)), lit(3))
    assert (
        sum(count_scanned_rows(spread_table.filter(file_group == i)) for i in range(3))
        == 20_000
    )
    assert (
        filesystem.get_input_file_column(spread_table.dropDuplicates(["key"])) is None
    )
    assert filesystem.get_input_file_column(spark.range(3)) is None


def test_wide_interval_join_avoids_skew_without_broadcast(unbroadcast, low_limits):
    hourly_expr = "timestamp_ntz'2024-01-01' + make_dt_interval(0, id) AS t"
    points_df = unbroadcast.range(4_000, numPartitions=32).selectExpr(hourly_expr)
    intervals_df = create_df(
        unbroadcast,
        "start timestamp_ntz, end timestamp_ntz",
        [(at("1900-01-01"), at("2100-01-01"))] * 3,
    )
    joined_df = joins.join_intervals(points_df, "t", intervals_df, "start", "end")
    assert "Broadcast" not in physical_plan(joined_df)
    assert max_partition_fraction(joined_df) < 0.35
    assert joined_df.count() == 12_000


def test_interval_join_emits_each_match_once_for_any_interval_length(spark):
    rng, epoch = Random(2), at("1970-01-01")
    offsets = [
        rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 16.5)) for _ in range(120)
    ]
    times = [epoch + timedelta(microseconds=offset) for offset in offsets]
    times += [epoch, epoch + timedelta(hours=32), epoch - timedelta(hours=1)]
    intervals = [
        (interval_id, rng.choice(times), rng.choice([*times, None]))
        for interval_id in range(150)
    ]
    joined_df = joins.join_intervals(
        create_df(spark, "time timestamp_ntz", [(time,) for time in [*times, None]]),
        "time",
        create_df(
            spark, "number int, start timestamp_ntz, end timestamp_ntz", intervals
        ),
        "start",
        "end",
    )
    assert "NestedLoop" not in physical_plan(joined_df)
    assert to_multiset(joined_df.select("number", "time")) == to_multiset(
        (interval_id, time)
        for interval_id, start, end in intervals
        for time in times
        if end and start < time < end
    )


def test_connected_components_of_chains_stars_and_rings(spark):
    chain = range(300)
    star = range(300, 500)
    ring = range(500, 520)
    pair = range(520, 522)
    edges = [(node, node + 1) for node in chain[:-1]] + [
        (star[-1], node) for node in star
    ]
    edges += [(node, ring[(i + 1) % len(ring)]) for i, node in enumerate(ring)]
    edges += [tuple(pair), tuple(reversed(pair)), (999, 999)]
    nodes_by_root = defaultdict(list)
    for row in records(
        components.connected_components(create_df(spark, "a bigint, b bigint", edges))
    ):
        nodes_by_root[row["root"]].append(row["node"])
    assert sorted(map(sorted, nodes_by_root.values())) == [
        list(chain),
        list(star),
        list(ring),
        list(pair),
    ]
    assert all(root in nodes for root, nodes in nodes_by_root.items())


def test_connected_components_cleans_up_intermediate_output(spark, tmp_path):
    with patch("tidemark.workspace.shared_folder", return_value=str(tmp_path)):
        labels_df = components.connected_components(
            spark.range(60).selectExpr("id AS a", "id + 1 AS b")
        )
    assert labels_df.select("root").distinct().count() == 1
    assert [
        path.name.partition("-")[0] for path in (tmp_path / "tidemark").iterdir()
    ] == ["components"]


def test_input_columns_named_like_internal_columns_are_preserved(spark):
    df = spark.range(6).selectExpr(
        "id", "id + 1 AS _salt", "id + 2 AS _filter_word", "id + 3 AS _FILTER_BITS"
    )
    assert to_multiset(
        joins.salted_lookup_join(df, spark.range(6), "id", hot=[1])
    ) == to_multiset(df)
    assert to_multiset(
        joins.anti_join_batch(df, spark.range(2), ["id"])
    ) == to_multiset(df.filter("id > 1"))
