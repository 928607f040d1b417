"""Tests for pivot-based top-k search against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support import to_multiset, create_df
from tidemark.llm import jobs, pivot_search
from tidemark.llm.pivot_search import (
    PivotSpace,
    top_k_with_pruning,
    build_index,
    search,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(rows, queries, k, skip_own_id):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in rows
        ]
        top_k = sorted(
            pair for pair in scores if not (skip_own_id and pair[1] == query_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


@pytest.mark.parametrize("skip_own_id", [False, True])
def test_search_is_exact_across_blocks_with_ties_and_skew(
    spark, monkeypatch, skip_own_id
):
    monkeypatch.setattr(pivot_search, "BLOCK_VALUES", 4_000)
    monkeypatch.setattr(pivot_search, "QUERIES_PER_BLOCK", 16)
    vectors = np.random.default_rng(0).integers(-9, 10, (900, 3)).tolist()
    rows = [
        (vec_id, [3, 3, 3] if vec_id % 3 == 0 else vector)
        for vec_id, vector in enumerate(vectors)
    ]
    queries = [*rows[::20], (-1, [0, 0, 0])]
    index = build_index(create_df(spark, SCHEMA, rows), pivots=8)
    result_df = search(
        index, create_df(spark, SCHEMA, queries), 7, skip_own_id=skip_own_id
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(rows, queries, 7, skip_own_id)
    )


def test_ignores_invalid_rows_and_pads_short_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [5]),
        (3, []),
        (4, [-1, 1, 2**30]),
        (1, [1, 2]),
        (9, [1e300]),
    ]
    invalid_rows = [
        (None, [9, 9]),
        (5, None),
        (6, [None, 9]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
    ]
    vectors_df = create_df(spark, SCHEMA, valid_rows + invalid_rows).selectExpr(
        "*", "0 AS vector", "0 AS distances"
    )
    queries = [(1, [1, 2]), (10, [1, 0, 1, 99])]
    result_df = search(
        build_index(vectors_df),
        create_df(spark, SCHEMA, [*queries, (1, [4, 4]), *invalid_rows]),
        k=50,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(valid_rows, queries, 50, False)
    )


def test_pivot_bounds_prune_most_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 32))[rng.integers(0, 40, 8_000)] + rng.normal(
        0, 0.05, (8_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    points = PivotSpace(32, 1.0, np.empty(0)).lifted(vectors)
    space = PivotSpace(32, 1.0, pivot_search._farthest_point_sample(points, 32))
    ids = np.arange(len(vectors))
    for query in vectors[:20]:
        bounds = np.abs(
            space.distances(points) - space.distances(np.r_[query, 0][None])
        ).max(axis=1)
        top_ids, _, num_scored = top_k_with_pruning(
            query, vectors, ids, np.argsort(bounds), bounds, 1.0, 10
        )
        assert top_ids.tolist() == np.argsort(-(vectors @ query))[:10].tolist()
        assert num_scored < len(vectors) / 10


def test_large_components_are_scored_exactly_or_raise_on_overflow(spark, tmp_path):
    rows = [
        (0, [2.0**21, 1 / 64]),
        (1, [2.0**21, 1 / 64]),
        (2, [2.0**21, 2 / 64]),
        (3, [0.0, 2.0**54]),
    ]
    create_df(spark, SCHEMA, [*rows, (4, [-1e30, 0.0])]).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result_df = jobs.nearest_embeddings(spark, str(tmp_path), k=3)
    assert to_multiset(result_df) == to_multiset(
        [(0, 1, 3, 2**60), (0, 2, 2, 2**54 + 2), (0, 3, 1, 2**54 + 1)]
    )
    with pytest.raises(Exception, match="overflows"):
        jobs.nearest_embeddings(spark, str(tmp_path), k=4).collect()


def test_queries_probe_few_cells_on_clustered_data(spark, monkeypatch):
    rng = np.random.default_rng(2)
    original_visit = pivot_search._visit
    probed_fractions = []
    centroids = rng.choice([-100, 100], (20, 16))
    rows = list(
        enumerate(
            (
                centroids[rng.integers(0, 20, 2_000)] + rng.integers(-3, 4, (2_000, 16))
            ).tolist()
        )
    )

    def spy_visit(index, queries, blocks, *args):
        probed_fractions.append(
            sum(blocks[row.cells].sum() for row in queries.collect())
            / index.cells.blocks.sum()
        )
        return original_visit(index, queries, blocks, *args)

    monkeypatch.setattr(pivot_search, "BLOCK_VALUES", 4_800)
    monkeypatch.setattr(pivot_search, "_visit", spy_visit)
    result_df = search(
        build_index(create_df(spark, SCHEMA, rows)),
        create_df(spark, SCHEMA, rows[:50]),
        5,
        whole_numbers=True,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(rows, rows[:50], 5, False)
    )
    assert sum(probed_fractions) / 50 < 0.15
