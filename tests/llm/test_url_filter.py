"""Tests for URL rules and n-gram models, using a Python reference and held-out URLs. All URLs are synthetic."""

from __future__ import annotations

from collections import Counter
from math import log
from random import Random

import pytest

from tests.llm.corpus import words
from tests.support import to_multiset, create_df, records
from tidemark.llm.jobs import URL_RULES
from tidemark.llm.url_filter import (
    Rule,
    classify_urls_with_weak_labels,
    fit_url_model,
    classify_urls,
    match_rules,
)

EXAMPLE_SCHEMA = "url string, rejected boolean"
EXPECTED_URL_PARTS = {
    "https://A.Example.NET/en/x?q=/de/#top": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://example.net": ("example.net", "", None, None),
    "http://example.net?x=/en/": ("example.net", "", None, None),
    "http://planet/": ("planet", "/", None, None),
    "://net/": ("net", "/", "net/", "block"),
    "x://É.org/fr/\nhttp://a.net/": (
        "É.org",
        "/fr/\nhttp://a.net/",
        "org/fr/",
        "allow",
    ),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, None),
    "example.com/de/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def generate_urls(rng, count):
    for _ in range(count):
        rejected = rng.random() < 0.3
        spam_host = f"{rng.choice(['win', 'xxl', 'cheap'])}-{rng.randrange(999)}"
        host = spam_host if rejected else "".join(words(rng, 2))
        yield f"http://{host}.example.com/{'/'.join(words(rng, 2))}", rejected


def reference_log_likelihood(examples, normalized_url, order, min_context):
    texts = ["\x02" * order + example + "\x03" for example in examples]
    positions = [(text, pos) for text in texts for pos in range(order, len(text))]
    ngram_counts = Counter(
        text[pos - length : pos + 1]
        for text, pos in positions
        for length in range(order + 1)
    )
    context_counts = Counter()
    distinct_next = Counter(ngram[:-1] for ngram in ngram_counts)
    for ngram, count in ngram_counts.items():
        context_counts[ngram[:-1]] += count
    padded = "\x02" * order + normalized_url + "\x03"
    total = 0
    for pos in range(order, len(padded)):
        probability = 1 / 256
        for context in (padded[pos - length : pos] for length in range(order + 1)):
            if context_counts[context] >= min_context:
                count = ngram_counts.get(context + padded[pos], 0)
                probability = (count + distinct_next[context] * probability) / (
                    context_counts[context] + distinct_next[context]
                )
        total += log(probability)
    return total / (len(normalized_url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    matched_df = match_rules(
        create_df(spark, "url string", [(url,) for url in EXPECTED_URL_PARTS]),
        URL_RULES,
    )
    assert to_multiset(matched_df) == to_multiset(
        (url, *expected) for url, expected in EXPECTED_URL_PARTS.items()
    )
    assert (
        match_rules(create_df(spark, "url string", [("x://a/",)]), []).first().rule
        is None
    )
    tied_rules = [Rule("allow", "a.b", "/"), Rule("block", "b", "/xy")]
    page_df = create_df(spark, "url string", [("x://a.b/xy",)])
    assert [
        match_rules(page_df, rules).first().rule
        for rules in (tied_rules, tied_rules[::-1])
    ] == ["a.b/", "b/xy"]
    with pytest.raises(ValueError, match="verdict"):
        Rule("maybe", "net")


def test_model_classifies_unseen_urls_unless_a_rule_matches(spark):
    rng = Random(0)
    examples_df = create_df(
        spark, EXAMPLE_SCHEMA, [*generate_urls(rng, 1_500), ("http://ignored/", None)]
    )
    model = fit_url_model(examples_df, order=3)
    edge_cases = [
        None,
        "",
        "HTTP://🚀.Example.com/é",
        "http://a.com/" + "long/" * 20_000,
        "http://win-7.example.org/fr/",
    ]
    held_out = list(generate_urls(rng, 300))
    pages_df = create_df(
        spark, EXAMPLE_SCHEMA, held_out + [(url, None) for url in edge_cases * 2]
    )
    predictions = records(
        classify_urls(
            pages_df.selectExpr("*", "1 AS url_key", "2 AS host"), URL_RULES, model
        )
    )
    assert len(predictions) == 310 and all(row["url_key"] == 1 for row in predictions)

    labeled = [row for row in predictions if row["rejected"] is not None]
    assert sum(
        (row["verdict"] == "block") == row["rejected"] for row in labeled
    ) >= 0.98 * len(labeled)
    assert sum(row["block_probability"] for row in labeled) == pytest.approx(
        sum(label for _, label in held_out), rel=0.1
    )
    train_rows = set(
        examples_df.filter("pmod(xxhash64(split_part(url, '/', 3)), 5) > 0")
        .dropna()
        .collect()
    )
    assert sum(
        bucket.urls for bucket in model.reliability
    ) == examples_df.dropna().distinct().count() - len(train_rows)
    assert all(
        abs(bucket.predicted - bucket.observed) < 0.05
        for bucket in model.reliability
        if bucket.urls > 50
    )
    urls_by_class = [
        [url.removeprefix("http://") for url, label in train_rows if label == target]
        for target in (True, False)
    ]
    by_url = {row["url"]: row for row in predictions}
    assert (
        by_url[edge_cases[-1]]["verdict"] == "allow"
        and by_url[edge_cases[-1]]["log_ratio"] > 0
    )
    for url in [*edge_cases, held_out[0][0]]:
        normalized_url = (url or "").lower().removeprefix("http://")
        rejected_score, accepted_score = (
            reference_log_likelihood(urls, normalized_url, 3, 2)
            for urls in urls_by_class
        )
        assert by_url[url]["log_ratio"] == pytest.approx(
            rejected_score - accepted_score, abs=1e-5
        )


def test_only_rules_block_without_training_data(spark):
    pages_df = create_df(spark, "url string", [("http://a.net/",), ("http://a.com/",)])
    classified_df = classify_urls(
        pages_df,
        URL_RULES,
        fit_url_model(create_df(spark, EXAMPLE_SCHEMA, []), order=1),
    )
    assert to_multiset(
        classified_df.select("verdict", "block_probability")
    ) == to_multiset([("block", 0.5), ("allow", 0.5)])


def test_weak_labels_generalize_to_similar_unlisted_hosts(spark):
    rng = Random(1)
    spam_hosts = [f"cheap-xxl-win-{number}.example.com" for number in range(100, 160)]
    hosts = spam_hosts * 3 + [
        f"{''.join(words(rng, 2))}.example.com" for _ in range(600)
    ]
    pages_df = create_df(
        spark,
        EXAMPLE_SCHEMA,
        [(f"http://{host}/{words(rng, 1)[0]}", host in spam_hosts) for host in hosts],
    )
    unmatched_df = classify_urls_with_weak_labels(
        pages_df, [Rule("block", host) for host in spam_hosts[1:]]
    ).filter("rule IS NULL")
    assert to_multiset(unmatched_df.select("rejected", "verdict")) == to_multiset(
        [(False, "allow")] * 600 + [(True, "block")] * 3
    )
