"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, words
from tests.support import to_multiset, create_df, records
from tidemark.llm import jaccard_join, shingles
from tidemark.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tidemark.llm.shingles import ShingleOrder, SimilarityConfig


def reference_shingle_set(text, width):
    tokens = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_links(sets, percent):
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b, intersection, union)
        for a, b, intersection, union in overlaps
        if union and 100 * intersection >= percent * union
    ]


def reference_components(sets, percent):
    component_ids = {key: key for key in sets}
    for a, b, *_ in reference_links(sets, percent):
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            key: low if value == high else value for key, value in component_ids.items()
        }
    return component_ids


def generate_near_duplicates(random):
    """Generate borderline near duplicates, a sliding-window chain, exact duplicates and texts sharing a passage."""
    texts, passage = [], words(random, 60)
    for length, n_variants in ((8, 20), (40, 30), (150, 130), (600, 10)):
        base = words(random, length)
        for _ in range(n_variants):
            edited = base[: random.choice([length, length, length - length // 10])]
            for _ in range(random.randint(0, 1 + length // 50)):
                edited[random.randrange(len(edited))] = words(random, 1)[0]
            texts.append(" ".join(edited))
    chain = words(random, 200)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 100, 4)]
    texts += [
        " ".join(passage + words(random, random.randint(0, 40))) for _ in range(90)
    ]
    texts += (
        [texts[0].upper()] * 40
        + [prose(random, 50) for _ in range(30)]
        + EDGE_CASE_TEXTS
        + ["a B", "a  b\n"]
    )
    return random.sample(texts, len(texts))


@pytest.mark.parametrize("percent", [30, 50, 80, 90, 100])
@pytest.mark.parametrize("class_starts", [(9, 9), (0, 9), (0, 0), (1, 5)])
def test_similar_sets_share_a_signature_that_passes_all_filters(percent, class_starts):
    random = np.random.default_rng(percent)
    similarity = SimilarityConfig(1, percent)
    order = ShingleOrder(
        random.integers(0, 9, 1_024).astype(np.uint16), np.array(class_starts)
    )
    for size in [*range(1, 40), *random.integers(40, 700, 40)]:
        universe = random.integers(0, 2**64, size, np.uint64)
        split_fraction = random.random()
        n_differing = size - similarity.smallest_partner(size)
        split_index = round(split_fraction * n_differing)
        sets = [
            np.sort(universe[split_index:]),
            np.sort(np.r_[universe[:split_index], universe[n_differing:]]),
        ]
        max_match_sizes = []
        for shingle_set in sets:
            signatures, n_missed, _ = shingles.compute_signatures(
                shingle_set, order, similarity
            )
            max_match_sizes.append(
                dict(
                    zip(
                        signatures,
                        similarity.largest_partner(len(shingle_set), n_missed),
                        strict=True,
                    )
                )
            )
        shared_signatures = max_match_sizes[0].keys() & max_match_sizes[1].keys()
        assert any(
            max_match_sizes[0][key] >= len(sets[1])
            and max_match_sizes[1][key] >= len(sets[0])
            for key in shared_signatures
        )
        parities = shingles.fold_parity_bitmaps([*map(shingles.parity_of, sets)])
        assert np.bitwise_count(parities[0] ^ parities[1]).sum() <= n_differing


def test_combination_signatures_yield_fewer_candidates_than_single_frequent_shingles():
    random = np.random.default_rng(0)
    frequencies = np.zeros(64, np.uint16)
    vocabulary = random.integers(0, 2**64, 2_000, np.uint64)
    sets = [np.sort(random.choice(vocabulary, 100, replace=False)) for _ in range(60)]

    def count_candidates(class_starts):
        results = [
            shingles.compute_signatures(
                shingle_set,
                ShingleOrder(frequencies, np.array(class_starts)),
                SimilarityConfig(),
            )
            for shingle_set in sets
        ]
        return sum(bool(set(a[0]) & set(b[0])) for a, b in combinations(results, 2))

    assert (
        count_candidates((1, 1))
        > 3 * count_candidates((0, 1))
        > 3 * count_candidates((0, 0))
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_set_sizes_match_reference(width):
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS])
    assert [*map(len, shingles.compute_shingle_sets(texts, width))] == [
        len(reference_shingle_set(text, width)) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize(
    ("similarity", "block"),
    [(SimilarityConfig(3, 90), 2**19), (SimilarityConfig(5, 80), 8_000)],
)
def test_groups_and_links_match_brute_force(spark, monkeypatch, similarity, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    texts = generate_near_duplicates(Random(block))
    sets = {
        doc_id: reference_shingle_set(text, similarity.words)
        for doc_id, text in enumerate(texts)
    }
    join = JaccardJoin(documents(spark, texts), similarity, counters=2**16)
    component_ids = reference_components(sets, similarity.percent)
    assert to_multiset(join.groups()) == to_multiset(
        (key, len(sets[key]), component_ids[key]) for key in sets
    )

    representatives = {
        key: (
            min(other for other in sets if sets[other] == shingle_set)
            if shingle_set
            else key
        )
        for key, shingle_set in sets.items()
    }
    assert {
        row["doc_id"]: row["representative"] for row in records(join.membership())
    } == representatives
    assert to_multiset(join.links()) == to_multiset(
        reference_links(
            {key: sets[key] for key in representatives.values()}, similarity.percent
        )
    )


def test_deduplication_keeps_one_id_per_cluster_and_preserves_columns(spark):
    text = prose(Random(0), 200)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (9, text),
        (None, text),
        (7, None),
        (8, None),
    ]
    docs = create_df(spark, "doc_id int, text string", rows).selectExpr(
        "*", "1 AS duplicate_id", "2 AS size"
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        (*row, 1, 2) for row in rows if row[0] not in (5, 9)
    )


@pytest.mark.parametrize("arguments", [(0, 80), (5, 0), (5, 101)])
def test_rejects_invalid_similarity_config(arguments):
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(*arguments)
