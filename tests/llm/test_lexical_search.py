"""Tests for automaton-based ranking against a brute-force BM25 implementation, using synthetic texts."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import to_multiset, create_df
from tidemark.llm import lexical_search
from tidemark.llm.lexical_search import Bm25Params, ItemAutomaton, rank_documents

DOCS = "doc_id bigint, text string"
ITEMS = "item_id bigint, text string"


def extract_terms(text):
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def brute_force_bm25(docs, items, k, b=75):
    doc_term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    n_docs = len(doc_term_freqs)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)

    def score_term(term, term_freqs):
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        length_norm = 100 - b + b * term_freqs.total() * n_docs // n_terms
        return idf * (
            10**9 * term_freqs[term] // (1000 * term_freqs[term] + 12 * length_norm)
        )

    for item_id, text in items:
        query_terms = Counter(extract_terms(text))
        scores = [
            (
                -sum(
                    query_freq * score_term(term, term_freqs)
                    for term, query_freq in query_terms.items()
                    if term in term_freqs
                ),
                doc_id,
            )
            for doc_id, term_freqs in doc_term_freqs
            if doc_id is not None
        ]
        for rank, (negated_score, doc_id) in enumerate(sorted(scores)[:k], 1):
            if negated_score:
                yield item_id, rank, doc_id, -negated_score


@given(
    st.lists(st.text("aAb é\n_1", max_size=30), min_size=1, max_size=5),
    st.integers(1, 40),
)
def test_counts_only_whole_terms_across_scan_window_boundaries(texts, window_bytes):
    query_terms = [b"a", b"ab", b"aa", b"b1", "é".encode(), b"aab", b"aaba", b"aabb"]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lexical_search, "_SCAN_BYTES", window_bytes)
        patch.setattr(lexical_search, "_HEAD_BYTES", 3)
        hits = ItemAutomaton([Counter(query_terms)]).scan(
            pa.array([*texts, "aab aaba,AABA aabab"])
        )
    expected = [extract_terms(text) for text in [*texts, "aab aaba,AABA aabab"]]
    assert hits.lengths.tolist() == [*map(len, expected)]
    actual = {
        (text_index, query_terms[term_index]): count
        for text_index, term_index, count in zip(*hits[1:], strict=True)
    }
    assert actual == Counter(
        (text_index, term)
        for text_index, terms in enumerate(expected)
        for term in terms
        if term in query_terms
    )


@pytest.mark.parametrize("block_term_bytes", [15_000, lexical_search.BLOCK_TERM_BYTES])
def test_rankings_match_brute_force_with_single_or_multiple_blocks(
    spark, block_term_bytes
):
    random = Random(0)
    texts = [prose(random, random.randint(1, 300)) for _ in range(150)]
    docs = [
        *enumerate(texts + EDGE_CASE_TEXTS + texts[:1] * 12),
        (3, texts[3]),
        (None, texts[4]),
    ]
    items = [
        *enumerate(
            [text[20:140] for text in texts[:15]] + EDGE_CASE_TEXTS + ["unheard"]
        ),
        (None, texts[9]),
    ]
    docs_df = create_df(spark, DOCS, docs).repartition(3)
    items_df = create_df(spark, ITEMS, items + items[:2])
    ranked_df = rank_documents(
        docs_df,
        items_df,
        7,
        Bm25Params(b_percent=25),
        block_term_bytes=block_term_bytes,
    )
    assert to_multiset(ranked_df) == to_multiset(brute_force_bm25(docs, items, 7, b=25))


def test_sampled_score_threshold_prunes_rows_and_preserves_rankings_and_ties(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    random = Random(2)
    candidate_counts = []
    original_ranked = lexical_search._ranked
    session.conf.set("spark.sql.files.openCostInBytes", str(2**30))
    monkeypatch.setattr(
        lexical_search,
        "_ranked",
        lambda df: candidate_counts.append(df.cache().count()) or original_ranked(df),
    )
    duplicate_text = prose(random, 40)
    docs = [
        (doc_id, prose(random, 40) if doc_id % 3 else duplicate_text)
        for doc_id in range(1_500)
    ] + [(1_500, "lonely")]
    docs += [docs[0], (None, duplicate_text)]
    items = list(
        enumerate([duplicate_text, "lonely", *[prose(random, 8) for _ in range(20)]])
    )
    create_df(session, DOCS, docs).repartition(
        lexical_search.THRESHOLD_SAMPLE_FILES
    ).write.parquet(str(tmp_path / "docs"))
    ranked_df = rank_documents(
        session.read.parquet(str(tmp_path / "docs")),
        create_df(session, ITEMS, items),
        3,
    )
    assert to_multiset(ranked_df) == to_multiset(brute_force_bm25(docs, items, 3))
    assert (
        len(candidate_counts) == 2
        and sum(candidate_counts)
        < 0.7 * 3 * len(items) * lexical_search.THRESHOLD_SAMPLE_FILES
    )


def test_blocks_respect_size_limit_unless_single_item_exceeds_it():
    items = [
        (item_id, Counter({b"x" * size: 1}))
        for item_id, size in enumerate([8, 8, 8, 98, 8])
    ]
    assert [list(block) for block in lexical_search._chunk_items(items, 25)] == [
        [0, 1],
        [2],
        [3],
        [4],
    ]


def test_long_texts_and_terms_are_not_truncated(spark):
    term = "z" * 400_000
    docs = list(
        enumerate(
            [
                "some filler " * 1_700_000 + "needle",
                f"{term} needle",
                f"{term}z",
                "some",
            ]
        )
    )
    items = [(0, "needle filler"), (1, term)]
    ranked_df = rank_documents(
        create_df(spark, DOCS, docs), create_df(spark, ITEMS, items), 5
    )
    assert to_multiset(ranked_df) == to_multiset(brute_force_bm25(docs, items, 5))


def test_supports_custom_column_names_and_multiple_texts_per_item(spark):
    docs = (
        documents(spark, ["red fox", "red hen", "owl"])
        .toDF("score", "a.b")
        .withColumn("text", lit("owl"))
    )
    items = create_df(spark, "item string, rank string", [("q", "fox"), ("q", "owl")])
    ranked_df = rank_documents(
        docs, items, 5, doc_id="score", text="a.b", item_id="item", item_text="rank"
    )
    assert to_multiset(ranked_df) == to_multiset(
        brute_force_bm25(
            enumerate(["red fox", "red hen", "owl"]), [("q", "fox owl")], 5
        )
    )


@pytest.mark.parametrize(
    ("texts", "asked"),
    [([], ["a"]), (["a"], []), ([None, "?"], ["a"]), (["a"], [None, "?"])],
)
def test_returns_empty_result_when_either_side_has_no_terms(spark, texts, asked):
    ranked_df = rank_documents(
        documents(spark, texts), create_df(spark, ITEMS, enumerate(asked)), 3
    )
    assert ranked_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert ranked_df.isEmpty()
