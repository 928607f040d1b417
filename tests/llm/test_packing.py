"""Tests that sequence packing emits each token exactly once, respects all limits and wastes little capacity."""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, WORD_BPE, documents, reference_token_ids
from tests.support import to_multiset, create_df, records
from tidemark.llm import packing
from tidemark.llm.packing import (
    SequenceLimits,
    pack_bins,
    pack_documents,
    pack_examples,
)
from tidemark.llm.tokenizer import resolve_tokenizer_path

SCHEMA = "example_id bigint, token_ids array<int>, loss_mask array<boolean>"
LIMITS = SequenceLimits(tokens=64, segments=4, loss_tokens=40)


def unpack_examples(sequences, column, limits):
    """Reassemble each example's ``column`` values, asserting that sequences have no gaps and respect the limits."""
    chunks_by_example = defaultdict(list)
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        assert (
            len(sequence["token_ids"]) <= limits.tokens
            and len(sequence["segments"]) <= limits.segments
        )
        assert (
            sum(sequence.get("loss_mask", [1] * len(sequence["token_ids"])))
            <= limits.loss_tokens
        )
        end = 0
        for segment in sequence["segments"]:
            assert segment["offset"] == end
            end += segment["length"]
            chunks_by_example[segment["example_id"]].append(
                (segment["start"], sequence[column][segment["offset"] : end])
            )
        assert end == len(sequence[column])
    return {
        example_id: [value for _, values in sorted(chunks) for value in values]
        for example_id, chunks in chunks_by_example.items()
    }


def count_first_fit_decreasing_bins(sequences, limits):
    """Return the number of sequences that first-fit decreasing needs to pack the same segments."""
    masks = [
        sequence["loss_mask"][segment["offset"] :][: segment["length"]]
        for sequence in sequences
        for segment in sequence["segments"]
    ]
    remaining = np.tile(
        [limits.tokens, limits.segments, limits.loss_tokens], (len(masks), 1)
    )
    for demand in sorted(
        ((len(mask), 1, sum(mask)) for mask in masks), key=lambda demand: -demand[0]
    ):
        remaining[np.argmax((remaining >= demand).all(axis=1))] -= demand
    return (remaining[:, 1] < limits.segments).sum()


@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.just(1), st.integers(0, 6)),
        min_size=1,
        max_size=40,
    )
)
def test_each_item_is_packed_once_and_fits_no_earlier_bin(items):
    demands = np.array(items)
    capacity = np.array([10, 3, 6])
    bins = pack_bins(demands, capacity)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(items))
    )
    for i, bin_items in enumerate(bins):
        remaining = capacity - demands[bin_items].sum(axis=0)
        assert (remaining >= 0).all()
        assert not any(
            (demands[item] <= remaining).all()
            for later_bin in bins[i + 1 :]
            for item in later_bin
        )


@given(
    st.lists(
        st.tuples(st.integers(1, 16), st.just(1), st.integers(0, 8)),
        min_size=16,
        max_size=16,
    )
)
def test_bins_match_reference_dot_product_heuristic(items):
    """All divisors are powers of two, so there is no floating-point rounding and ties are exact."""
    capacity = (16, 4, 8)
    pending = list(range(16))
    bins = []
    weights = [
        sum(demands) / 16 / limit**3
        for *demands, limit in zip(*items, capacity, strict=True)
    ]
    while pending:
        remaining = capacity
        bins.append([])
        while candidates := [
            item for item in pending if all(map(operator.le, items[item], remaining))
        ]:
            best = max(
                candidates,
                key=lambda item: sum(
                    map(math.prod, zip(weights, items[item], remaining, strict=True))
                ),
            )
            remaining = tuple(map(operator.sub, remaining, items[best]))
            bins[-1].append(pending.pop(pending.index(best)))
    assert sorted(pack_bins(np.array(items), np.array(capacity))) == sorted(bins)


def test_pairs_items_with_complementary_demands():
    demands = np.array([(5, 1, 5)] * 10 + [(5, 1, 1)] * 10)
    assert len(pack_bins(demands, np.array([10, 4, 6]))) == 10


def test_instruction_packing_is_lossless_efficient_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_PIECES", 200)
    rng, rows = Random(0), []
    for example_id in range(600):
        length = rng.choice(
            [rng.randint(1, 40), rng.randint(1, 40), rng.randint(41, 200)]
        )
        prompt_length = rng.randint(0, length)
        rows.append(
            (
                example_id,
                [rng.randrange(999) for _ in range(length)],
                [i >= prompt_length for i in range(length)],
            )
        )
    examples_df = create_df(spark, SCHEMA, rows)
    packed_df = pack_examples(examples_df, LIMITS, loss_mask="loss_mask")
    sequences = records(packed_df)
    assert unpack_examples(sequences, "token_ids", LIMITS) == {
        key: ids for key, ids, _ in rows
    }
    assert unpack_examples(sequences, "loss_mask", LIMITS) == {
        key: mask for key, _, mask in rows
    }
    split_ids = {
        segment["example_id"]
        for sequence in sequences
        for segment in sequence["segments"]
        if segment["start"]
    }
    assert split_ids == {
        key
        for key, ids, mask in rows
        if len(ids) > LIMITS.tokens or sum(mask) > LIMITS.loss_tokens
    }
    assert len(sequences) < count_first_fit_decreasing_bins(sequences, LIMITS)
    assert to_multiset(
        pack_examples(examples_df.repartition(5), LIMITS, loss_mask="loss_mask")
    ) == to_multiset(packed_df)


def test_handles_nulls_and_short_masks(spark):
    rows = [
        (1, None, None),
        (2, [], [True]),
        (3, [5, None, 6], None),
        (None, [7, 8], [True]),
        (4, [9], [None, True]),
    ]
    examples_df = create_df(spark, SCHEMA, rows).selectExpr(
        "*", "0 AS pool", "0 AS start", "0 AS step"
    )
    masked, unmasked = (
        records(pack_examples(examples_df, LIMITS, loss_mask=mask_col))
        for mask_col in ("loss_mask", None)
    )
    for sequences in (masked, unmasked):
        assert unpack_examples(sequences, "token_ids", LIMITS) == {
            3: [5, 6],
            None: [7, 8],
            4: [9],
        }
    assert unpack_examples(masked, "loss_mask", LIMITS) == {
        3: [False, False],
        None: [True, False],
        4: [False],
    }


def test_many_duplicate_rows_are_packed_in_bounded_pools(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_PIECES", 10)
    sequences = records(
        pack_examples(create_df(spark, SCHEMA, [(1, [3] * 10, None)] * 200), LIMITS)
    )
    assert (
        len({sequence["sequence_id"] for sequence in sequences}) == len(sequences) == 50
    )
    assert all(len(sequence["segments"]) == 4 for sequence in sequences)


def test_documents_are_split_without_losing_tokens(spark):
    sequences = records(
        pack_documents(
            documents(spark, EDGE_CASE_TEXTS),
            resolve_tokenizer_path(WORD_BPE),
            end_id=1,
        )
    )
    expected = {
        doc_id: [*reference_token_ids(WORD_BPE, text), 1]
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    assert unpack_examples(sequences, "token_ids", SequenceLimits()) == expected


def test_rejects_zero_limit():
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(segments=0)
