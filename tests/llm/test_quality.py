"""Tests for text counts, held-out classifier accuracy and the quality rules' false rejection bound."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from math import comb
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, junk, prose, words
from tests.support import to_multiset, create_df, records
from tidemark.llm.labels import labelled
from tidemark.llm.quality_classifier import (
    Gaussian,
    extract_features,
    fit_quality_model,
    score_quality,
)
from tidemark.llm.quality_rules import (
    BASE_COUNTS,
    RELAXATION_LEVELS,
    apply_rules,
    binomial_cdf,
    calibrate_rules,
)
from tidemark.llm.text_statistics import compute_text_counts

LABEL_SCHEMA = "doc_id bigint, quality int"
TEXT_FRAGMENTS = ["a ", "a ", "b ", "a\n", "#", " ", "\r", "é\xa0"]
DOC_SCHEMA = "doc_id bigint, text string, lang string"


def reference_counts(text):
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_distinct_words": len(set(tokens)),
        "top_word_count": max(Counter(tokens).values(), default=0),
    }


def assert_counts_match_reference(texts):
    counts = compute_text_counts(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        expected = reference_counts(text)
        assert {name: counts[name][i] for name in expected} == expected


@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=5))
def test_counts_match_reference_for_arbitrary_batches(texts):
    assert_counts_match_reference(texts)


def test_counts_match_reference_for_edge_case_texts():
    assert_counts_match_reference([text or "" for text in EDGE_CASE_TEXTS])


def test_ignores_conflicting_invalid_and_unmatched_labels(spark):
    labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (4, None),
        (None, 1),
        (99, 1),
    ]
    labelled_df = labelled(
        documents(spark, list("abcdef")),
        create_df(spark, LABEL_SCHEMA, labels),
        "doc_id",
        "quality",
    )
    assert to_multiset(labelled_df) == to_multiset([(0, 1), (4, 0)])


class TestClassifier:
    def test_classifies_held_out_texts_and_scores_edge_cases(self, spark):
        rng = Random(0)
        is_good = [rng.random() < 0.8 for _ in range(500)]
        texts = [
            (prose if good else junk)(rng, rng.randint(30, 300)) for good in is_good
        ]
        docs_df = documents(spark, texts + EDGE_CASE_TEXTS).selectExpr(
            "*", "'old' AS score", "0 AS label", "0 AS features"
        )
        model = fit_quality_model(
            docs_df, create_df(spark, LABEL_SCHEMA, enumerate(map(int, is_good[:250])))
        )
        scores = [
            row["score"]
            for row in records(score_quality(docs_df, model).orderBy("doc_id"))
        ]
        assert np.mean((np.array(scores[250:500]) >= 0.5) == is_good[250:]) > 0.98
        assert all(0 <= score <= 1 for score in scores)
        assert scores[500] == scores[501]

    @pytest.mark.parametrize(
        ("labels", "expected"), [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0)], 1 / 3)]
    )
    def test_falls_back_to_prior_when_a_class_is_missing(self, spark, labels, expected):
        docs_df = documents(spark, ["one", "TWO ###", None])
        scored_df = score_quality(
            docs_df, fit_quality_model(docs_df, create_df(spark, LABEL_SCHEMA, labels))
        )
        assert [row["score"] for row in records(scored_df)] == pytest.approx(
            [expected] * 3
        )

    def test_gaussian_log_density_matches_closed_form(self):
        rng = np.random.default_rng(0)
        mean = rng.normal(size=4)
        points = rng.normal(size=(5, 4))
        factor = rng.normal(size=(4, 4))
        covariance = factor @ factor.T + np.eye(4)
        distances = [
            (point - mean) @ np.linalg.solve(covariance, point - mean)
            for point in points
        ]
        expected = np.log(0.3) - 0.5 * (
            np.linalg.slogdet(covariance)[1] + np.array(distances)
        )
        assert Gaussian.of(mean, covariance, 0.3).log_density(points) == pytest.approx(
            expected
        )


class TestRules:
    @pytest.mark.parametrize(
        ("successes", "trials"), [(0, 0), (0, 59), (3, 100), (40, 1_000), (7, 7)]
    )
    def test_binomial_cdf_matches_exact_value(self, successes, trials):
        rate = Fraction(1, 20)
        exact = sum(
            comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(successes + 1)
        )
        assert binomial_cdf(successes, trials, 0.05) == pytest.approx(float(exact))

    def test_false_rejection_rate_is_bounded_per_stratum(self, spark):
        """Good ``code`` has many symbols, so its proposed cutoff must be relaxed. ``rare`` has too few labels to certify."""
        rng, rows = Random(1), []

        def make_text(symbol_rate):
            return " ".join(
                word + "###" * (rng.random() < symbol_rate) for word in words(rng, 80)
            )

        for lang, count, base_rate in (
            ("en", 2_900, 0.02),
            (None, 500, 0.02),
            ("code", 330, 0.4),
            ("rare", 40, 0.02),
        ):
            for _ in range(count):
                is_good = rng.random() < 0.7
                rows.append(
                    (
                        make_text(base_rate if is_good else rng.uniform(0.15, 0.6)),
                        lang,
                        int(is_good),
                    )
                )
        rng.shuffle(rows)
        docs_df = create_df(
            spark,
            DOC_SCHEMA,
            [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(rows)],
        )
        labels_df = create_df(
            spark,
            LABEL_SCHEMA,
            [(doc_id, row[2]) for doc_id, row in enumerate(rows) if doc_id % 3],
        )
        calibration = calibrate_rules(docs_df, labels_df)
        relaxations = {
            row["stratum"]: row["relaxation"] for row in records(calibration.strata)
        }
        assert (
            set(relaxations) == {"en", None, "code"}
            and relaxations["code"] > relaxations["en"]
        )
        assert set(calibration.cutoffs) == {"symbols"}

        held_out = [
            row
            for row in records(apply_rules(docs_df, calibration))
            if row["doc_id"] % 3 == 0
        ]

        def rejection_rate(lang, label):
            return np.mean(
                [
                    not row["kept"]
                    for row in held_out
                    if (row["lang"], rows[row["doc_id"]][2]) == (lang, label)
                ]
            )

        assert all(
            rejection_rate(lang, 1) <= 0.05 for lang in ("en", None, "code", "rare")
        )
        assert (
            rejection_rate("en", 0) > 0.6
            and rejection_rate(None, 0) > 0.6
            and rejection_rate("rare", 0) == 0
        )

    def test_applies_only_base_rules_without_labels(self, spark):
        texts = [
            *EDGE_CASE_TEXTS,
            prose(Random(0), 49),
            prose(Random(0), 50),
            prose(Random(0), 50),
        ]
        docs_df = documents(spark, texts).selectExpr(
            "*", "NULL AS lang", "1 AS counts", "2 AS relaxation", "3 AS kept"
        )
        results = records(
            apply_rules(
                docs_df, calibrate_rules(docs_df, create_df(spark, LABEL_SCHEMA, []))
            ).orderBy("doc_id")
        )
        assert [row["kept"] for row in results] == [False] * (len(texts) - 2) + [
            True,
            True,
        ]
        for row, text in zip(results, texts, strict=True):
            assert all(
                row[name] == reference_counts(text or "")[name] for name in BASE_COUNTS
            )
            assert (row["counts"], row["relaxation"], row["base_failed"]) == (
                1,
                2,
                not row["kept"],
            )


def test_fitted_means_and_shrunk_covariances_match_reference(spark):
    rng = Random(3)
    texts_by_class = [
        [junk(rng, 80) for _ in range(30)],
        [prose(rng, rng.randint(50, 200)) for _ in range(60)],
    ]
    labels_df = create_df(spark, LABEL_SCHEMA, enumerate([0] * 30 + [1] * 60))
    docs_df = documents(spark, texts_by_class[0] + texts_by_class[1]).selectExpr(
        "*", "0 AS _filter_word", "0 AS _salt"
    )
    model = fit_quality_model(docs_df, labels_df, pooling=0.3, shrinkage=0.2)
    features = [extract_features(pa.array(texts)) for texts in texts_by_class]
    class_covariances = [np.cov(rows.T, bias=True) for rows in features]
    pooled = (class_covariances[0] + 2 * class_covariances[1]) / 3
    for fitted, rows, covariance in zip(
        (model.bad, model.good), features, class_covariances, strict=True
    ):
        shrunk = 0.8 * (0.7 * covariance + 0.3 * pooled) + 0.2 * np.diag(
            np.maximum(np.diag(pooled), 1e-4)
        )
        assert fitted.mean == pytest.approx(rows.mean(axis=0))
        assert fitted.whitening @ shrunk @ fitted.whitening.T == pytest.approx(
            np.eye(len(shrunk)), abs=1e-6
        )


def test_cutoffs_and_relaxation_levels_match_reference_search(spark):
    rng, rows = Random(4), []
    for doc_id, in_proposal_split in (
        spark.range(900).selectExpr("id", "pmod(xxhash64(id), 3) = 0").collect()
    ):
        is_good = rng.random() < 0.7
        text = " ".join(
            [*words(rng, 60), "#" * int(abs(rng.gauss(0 if is_good else 60, 25)))]
        )
        ratio = text.count("#") / len(text.replace(" ", ""))
        rows.append(
            (doc_id, text, rng.choice("aab"), is_good, in_proposal_split, ratio)
        )
    docs_df = create_df(spark, DOC_SCHEMA, [row[:3] for row in rows])
    calibration = calibrate_rules(
        docs_df, create_df(spark, LABEL_SCHEMA, [(row[0], int(row[3])) for row in rows])
    )

    proposal_rows = [
        (is_good, ratio)
        for *_, is_good, in_proposal_split, ratio in rows
        if in_proposal_split
    ]
    gains = [
        sum(-3 if good else 1 for good, ratio in proposal_rows if ratio * 200 > step)
        for step in range(201)
    ]
    best_steps = [step for step, gain in enumerate(gains) if gain == max(gains)]
    cutoff = best_steps[len(best_steps) // 2] / 200
    expected = {}
    assert calibration.cutoffs == {"symbols": cutoff}
    for stratum in "ab":
        ratios = [
            ratio
            for *_, lang, is_good, in_proposal_split, ratio in rows
            if lang == stratum and is_good and not in_proposal_split
        ]
        for level in RELAXATION_LEVELS:
            if (
                binomial_cdf(
                    sum(ratio > cutoff + level * (1 - cutoff) for ratio in ratios),
                    len(ratios),
                    0.05,
                )
                > 0.1 / 2
            ):
                break
            expected[stratum] = level
    assert (
        dict(calibration.strata.select("stratum", "relaxation").collect())
        == expected
        != {}
    )
