"""Tests that the Jaccard join prunes candidate pairs on templated pages without missing any matches."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import count, count_if, spark_partition_id

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.llm.test_jaccard_join import generate_near_duplicates, reference_shingle_set
from tests.support import to_multiset
from tidemark.llm import crowds
from tidemark.llm.jaccard_join import (
    MAX_COUNTERS,
    MIN_COUNTERS,
    JaccardJoin,
    counters_for,
)
from tidemark.llm.runtime import repartition_and_sort
from tidemark.llm.shingles import SimilarityConfig


def generate_templated_pages(random, n_pages, prefix="page", n_slots=16):
    """Generate 200-word pages with four values per slot. Every 20th copies an earlier page, resampling a few slots."""
    assignments, pages = [], []
    for page_index in range(n_pages):
        assignment = [random.randrange(4) for _ in range(n_slots)]
        if page_index % 20 == 19:
            resampled_slots = random.sample(range(n_slots), random.randint(1, 6))
            assignment = [
                assignment[slot] if slot in resampled_slots else old
                for slot, old in enumerate(random.choice(assignments))
            ]
        assignments.append(assignment)
        values = {6 + 12 * slot: value for slot, value in enumerate(assignment)}
        pages.append(
            " ".join(
                f"{prefix}{position}-{values.get(position, '')}"
                for position in range(200)
            )
        )
    return pages


def reference_links(sets, percent):
    """Return all similar pairs with their intersection and union sizes, using the incidence matrix product."""
    column_by_shingle = {shingle: i for i, shingle in enumerate(set().union(*sets))}
    incidence = np.zeros((len(sets), len(column_by_shingle)), np.float32)
    for row, shingle_set in zip(incidence, sets, strict=True):
        row[[column_by_shingle[shingle] for shingle in shingle_set]] = 1
    intersection = (incidence @ incidence.T).astype(np.int32)
    union = intersection.diagonal()[:, None] + intersection.diagonal() - intersection
    pairs = np.argwhere(
        np.triu((100 * intersection >= percent * union) & (union > 0), 1)
    ).tolist()
    return [(a, b, int(intersection[a, b]), int(union[a, b])) for a, b in pairs]


def reference_groups(sets, percent):
    component_ids = np.arange(len(sets))
    for a, b, *_ in reference_links(sets, percent):
        low, high = sorted(component_ids[[a, b]])
        component_ids[component_ids == high] = low
    return [
        (doc_id, len(shingle_set), int(component_ids[doc_id]))
        for doc_id, shingle_set in enumerate(sets)
    ]


@pytest.fixture
def screened(monkeypatch):
    """Record the candidate count of each ``_compare`` call: same-bucket pairs with at least one probing member."""
    counts = []
    original_compare = JaccardJoin._compare

    def compare_spy(join, members, spanning_only):
        bucket_sizes = members.groupBy("site").agg(
            count("*").alias("n"), count_if("probes").alias("p")
        )
        counts.append(
            bucket_sizes.selectExpr("sum(p * (n - p) + p * (p - 1) div 2)").first()[0]
            or 0
        )
        return original_compare(join, members, spanning_only)

    monkeypatch.setattr(JaccardJoin, "_compare", compare_spy)
    return counts


def test_clusters_templated_pages_with_few_candidate_pairs(spark, screened):
    texts = generate_templated_pages(Random(0), 6_000)
    expected = reference_groups([reference_shingle_set(text, 3) for text in texts], 90)
    assert sum(doc_id != component_id for doc_id, _, component_id in expected) > 100
    assert to_multiset(
        JaccardJoin(documents(spark, texts), SimilarityConfig(3, 90)).groups()
    ) == to_multiset(expected)
    assert sum(screened) < 0.05 * len(texts) ** 2 / 2


def test_finds_all_similar_pairs_in_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(crowds, "CROWDED_SITE", 12)
    random = Random(1)
    # Truncate the second template's pages to varying lengths so that some exceed the combination limit.
    truncated_pages = [
        " ".join(page.split()[: random.randint(140, 200)])
        for page in generate_templated_pages(random, 250, "cut", n_slots=8)
    ]
    texts = (
        generate_templated_pages(random, 500)
        + truncated_pages
        + generate_near_duplicates(random)
        + EDGE_CASE_TEXTS
    )
    sets = [reference_shingle_set(text, 5) for text in texts]
    join = JaccardJoin(documents(spark, texts), counters=2**16)
    assert to_multiset(join.groups()) == to_multiset(reference_groups(sets, 80))
    representatives = set(
        {
            frozenset(shingle_set): doc_id
            for doc_id, shingle_set in reversed([*enumerate(sets)])
        }.values()
    )
    assert to_multiset(join.links()) == to_multiset(
        link
        for link in reference_links(sets, 80)
        if representatives.issuperset(link[:2])
    )


@pytest.mark.parametrize("crowd_size", [20, 1_000, 1_000_000])
def test_similar_sets_share_a_combination_signature(crowd_size):
    random = np.random.default_rng(crowd_size)
    n_compared = 0
    for n_bundles in random.integers(1, 25, 300):
        bundles = random.integers(0, 2**64, n_bundles, np.uint64)
        weights = random.integers(1, 6, n_bundles)
        doc_freqs = np.sort(random.integers(2, crowd_size + 1, n_bundles))
        membership = random.choice(
            ["both", "first", "second"], n_bundles, p=[0.8, 0.1, 0.1]
        )
        pair_signatures = []
        for side, other_side in (("first", "second"), ("second", "first")):
            mask = membership != other_side
            slack = weights[membership == side].sum()
            pair_signatures.append(
                crowds.build_combination_signatures(
                    bundles[mask], weights[mask], doc_freqs[mask], crowd_size, slack
                )
            )
        if all(signatures is not None for signatures in pair_signatures):
            n_compared += 1
            assert set(pair_signatures[0]) & set(pair_signatures[1])
    assert n_compared > 200


def test_combination_count_grows_with_bucket_size_up_to_limit():
    def build_signatures(bucket_size, slack):
        bundles = np.arange(1, 17, dtype=np.uint64)
        weights = np.full(16, 3)
        return crowds.build_combination_signatures(
            bundles, weights, np.full(16, bucket_size // 4), bucket_size, slack
        )

    # Choose 4 of the first 7 bundles (35), and 8 of the first 11 (165).
    assert (len(build_signatures(4_000, 10)), len(build_signatures(1_000_000, 10))) == (
        35,
        165,
    )
    assert len(build_signatures(4_000, -1)) == 0
    assert build_signatures(1_000_000, 20) is None


def test_counter_and_partition_counts_scale_with_input(spark):
    assert [*map(counters_for, (0, 10**9, 10**13))] == [
        MIN_COUNTERS,
        2**23,
        MAX_COUNTERS,
    ]
    repartitioned_df = repartition_and_sort(
        spark.range(10_000), "id", min_partitions=300
    )
    assert repartitioned_df.select(spark_partition_id()).distinct().count() == 300
