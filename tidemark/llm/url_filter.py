"""URL filtering with host and path rules and the likelihood ratio of two character-level language models.

One variable-order Markov model is trained on accepted URLs and another on rejected URLs. Each predicts a
character from the longest contexts that meet a minimum count, interpolated with Witten-Bell smoothing.
A URL's score is its per-character log-likelihood ratio, which is converted to a probability by Platt scaling
fitted on held-out hosts. The models are stored as DataFrames, so they can grow with the data.
"""

from __future__ import annotations

import logging
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    left,
    lit,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sort_array,
    struct,
    tanh,
    translate,
    unhex,
    when,
    xxhash64,
)

from tidemark.llm.runtime import sanitize_text, unique_column_name
from tidemark.operators.columns import exact_column, with_computed_once
from tidemark.operators.joins import salted_lookup_join
from tidemark.workspace import materialize

log = logging.getLogger(__name__)

ALLOW, BLOCK = "allow", "block"

_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_CLASSES = ("accepted", "rejected")
# Log ratios are summed as fixed-point integers (millionths), so scores don't depend on summation order.
_UNITS_PER_NAT = 1_000_000
_CALIBRATION_DIGITS = 2
_SLOPE_PENALTY = 0.01


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches ``host`` and ``path``."""
        return concat(lit("."), host).endswith(
            f".{self.host.lower()}"
        ) & path.startswith(self.path)


class ReliabilityBin(NamedTuple):
    """A calibration bin of held-out URLs: count, mean predicted probability and observed rejection rate."""

    urls: int
    predicted: float
    observed: float


@dataclass(frozen=True)
class UrlModel:
    """Per-class counts of ``grams`` (up to ``order`` + 1 characters) and ``contexts``, with Platt scaling parameters.

    ``reliability`` reports calibration on held-out hosts for each non-empty probability bin of width 0.1.
    """

    order: int
    grams: DataFrame
    contexts: DataFrame
    slope: float = 0.0
    intercept: float = 0.0
    reliability: tuple[ReliabilityBin, ...] = ()


def match_rules(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add each URL's ``host`` and ``path``, the longest matching ``rule``, and its ``rule_verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    extends from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Ties in
    length go to the first rule. The rules are combined into one expression, which scales to a few hundred rules.
    """
    host, path = (
        regexp_extract(sanitize_text(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})
    sorted_rules = sorted(rules, key=lambda rule: -len(str(rule)))
    conditions = [rule.fits(col("host"), col("path")) for rule in sorted_rules]

    def select_first_match(values: list[str]) -> Column:
        return coalesce(*map(when, conditions, values), lit(None).cast("string"))

    names = [*map(str, sorted_rules)]
    verdicts = [rule.verdict for rule in sorted_rules]
    return parsed.withColumns(
        {
            "rule": select_first_match(names),
            "rule_verdict": select_first_match(verdicts),
        }
    )


def fit_url_model(
    examples: DataFrame,
    *,
    url: str = "url",
    rejected: str = "rejected",
    order: int = 4,
    min_context: int = 2,
) -> UrlModel:
    """Train both language models on the distinct URLs of 80% of the hosts, and calibrate on the held-out hosts.

    ``rejected`` names a boolean column. Rows where it is null are ignored, and a URL with conflicting labels counts
    as rejected. A context of up to ``order`` characters is used if it occurs at least ``min_context`` times in a class.
    With no examples, every URL gets a probability of 0.5.
    """
    normalized = examples.select(
        _spelling(url).alias("spelling"),
        exact_column(rejected).cast("boolean").alias("rejected"),
    )
    urls = materialize(
        normalized.dropna()
        .groupBy("spelling")
        .agg(F.max("rejected").alias("rejected")),
        "urls",
    )
    is_held_out = pmod(xxhash64(_extract_host(col("spelling"))), lit(5)) == 0

    by_ngram = (
        urls.filter(~is_held_out)
        .select("rejected", _explode_ngrams(order).alias("gram"))
        .groupBy("gram")
    )
    ngram_counts = by_ngram.agg(
        count_if(~col("rejected")).alias("accepted"),
        count_if("rejected").alias("rejected"),
    )
    by_suffix = ngram_counts.select(
        *_CLASSES, _explode_suffixes(order).alias("suffix")
    ).groupBy("suffix")
    ngrams = materialize(
        by_suffix.agg(*[F.sum(name).alias(name) for name in _CLASSES]), "url-grams"
    )
    contexts = ngrams.groupBy(_suffix_context().alias("context")).agg(
        *[_context_stats(name, min_context) for name in _CLASSES]
    )
    model = UrlModel(order, ngrams, materialize(contexts, "url-contexts"))

    held_out = urls.filter(is_held_out)
    scored = held_out.select(_key(col("spelling")).alias("key"), "rejected").join(
        _compute_log_ratios(held_out, model), "key"
    )
    bins = scored.groupBy(F.round("log_ratio", _CALIBRATION_DIGITS), "rejected").count()
    histogram = np.array(bins.collect(), float).reshape(-1, 3)
    platt_params = _fit_platt_scaling(histogram)
    return UrlModel(
        order,
        ngrams,
        model.contexts,
        *platt_params,
        _compute_reliability_bins(histogram, *platt_params),
    )


def score_urls(pages: DataFrame, model: UrlModel, url: str = "url") -> DataFrame:
    """Add the per-character ``log_ratio`` and ``block_probability`` of each full URL. Null URLs are treated as empty."""
    key_col = unique_column_name(pages, "url_key")
    ratio_col = unique_column_name(pages, "url_log_ratio")
    log_ratios = _compute_log_ratios(
        pages.select(_spelling(url).alias("spelling")).distinct(), model
    ).toDF(key_col, ratio_col)
    joined = salted_lookup_join(
        pages.withColumn(key_col, _key(_spelling(url))), log_ratios, key_col
    )
    probability = 0.5 + 0.5 * tanh(
        0.5 * (model.slope * col(ratio_col) + model.intercept)
    )
    return joined.withColumns(
        {"log_ratio": col(ratio_col), "block_probability": probability}
    ).drop(key_col, ratio_col)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add the columns from ``match_rules`` and ``score_urls``, plus the final ``verdict``.

    A matching rule takes precedence. Otherwise the verdict is ``block`` if the probability exceeds ``threshold``.
    """
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    matched = match_rules(score_urls(pages, model, url), rules, url)
    return matched.withColumn("verdict", coalesce("rule_verdict", model_verdict))


def classify_urls_with_weak_labels(
    pages: DataFrame, rules: Sequence[Rule], url: str = "url", threshold: float = 0.5
) -> DataFrame:
    """Run ``classify_urls`` with weak labels: URLs blocked by a rule are rejected examples, and all others accepted.

    Hosts are split into two folds, and each fold is classified by a model trained on the other, so no URL is
    scored with counts that include it or its host. Each model's calibration is logged.
    """
    in_first_fold = (
        pmod(xxhash64(_extract_host(_spelling(url)), lit("half")), lit(2)) == 0
    )

    def classify_fold(in_fold: Column) -> DataFrame:
        train_df = match_rules(
            pages.filter(~in_fold).select(exact_column(url).alias("url")), rules
        )
        model = fit_url_model(
            train_df.withColumn("rejected", col("rule_verdict").eqNullSafe(BLOCK))
        )
        log.info("reliability on held-out hosts: %s", model.reliability)
        return classify_urls(pages.filter(in_fold), rules, model, url, threshold)

    return classify_fold(in_first_fold).union(classify_fold(~in_first_fold))


def _extract_host(normalized_url: Column) -> Column:
    return regexp_extract(normalized_url, "^[^/?#]*", 0)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _spelling(url: str) -> Column:
    """Normalize a URL for the models by stripping its scheme and lowercasing ASCII letters."""
    return _ascii_lower(regexp_replace(sanitize_text(url), "^[A-Za-z]*://", ""))


def _key(normalized_url: Column) -> Column:
    return unhex(md5(normalized_url))


def _explode_ngrams(order: int) -> Column:
    """Explode ``spelling`` into one n-gram per character and end marker, each with ``order`` preceding characters."""
    padded = concat(lit(_START * order), "spelling", lit(_END))
    return explode(regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}})).")))


def _explode_suffixes(order: int) -> Column:
    return explode(
        array(*[right("gram", lit(length + 1)) for length in range(order + 1)])
    )


def _suffix_context() -> Column:
    return left("suffix", F.length("suffix") - 1)


def _context_stats(class_name: str, min_context: int) -> Column:
    """Count a context's occurrences and distinct next characters in a class. Null below ``min_context`` occurrences."""
    stats = struct(
        F.sum(class_name).alias("seen"), count_if(col(class_name) > 0).alias("kinds")
    )
    return when(F.sum(class_name) >= min_context, stats).alias(f"after_{class_name}")


def _compute_log_ratios(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Return ``key`` and ``log_ratio`` for distinct normalized URLs. Each distinct n-gram is evaluated once."""
    keyed = with_computed_once(urls.select("spelling"), "key", _key(col("spelling")))
    occurrences = keyed.select("key", _explode_ngrams(model.order).alias("gram"))
    ngrams = materialize(occurrences.select("gram").distinct(), "url-grams")
    ngram_suffixes = ngrams.withColumn("suffix", _explode_suffixes(model.order))

    # A context has at most one suffix per character of the alphabet, so these two joins have no hot key.
    suffixes = (
        ngram_suffixes.select("suffix").distinct().join(model.grams, "suffix", "left")
    )
    counts = (
        suffixes.withColumn("context", _suffix_context())
        .join(model.contexts, "context", "left")
        .drop("context")
    )
    steps = sort_array(
        collect_list(struct(F.length("suffix"), *counts.drop("suffix").columns))
    )
    backoff_chains = (
        salted_lookup_join(ngram_suffixes, counts, "suffix")
        .groupBy("gram")
        .agg(steps.alias("steps"))
    )
    log_ratio = F.log(_witten_bell_probability("rejected")) - F.log(
        _witten_bell_probability("accepted")
    )
    ngram_scores = backoff_chains.select(
        "gram", F.round(log_ratio * _UNITS_PER_NAT).cast("long").alias("units")
    )
    mean_log_ratio = F.sum("units") / count("*") / _UNITS_PER_NAT
    return (
        salted_lookup_join(occurrences, ngram_scores, "gram")
        .groupBy("key")
        .agg(mean_log_ratio.alias("log_ratio"))
    )


def _witten_bell_probability(class_name: str) -> Column:
    """Compute the Witten-Bell probability by interpolating from the empty context up to the longest.

    The more distinct characters follow a context, the less weight it gets.
    """

    def interpolate(lower_order_prob: Column, step: Column) -> Column:
        stats = step[f"after_{class_name}"]
        interpolated = (
            coalesce(step[class_name], lit(0)) + stats["kinds"] * lower_order_prob
        ) / (stats["seen"] + stats["kinds"])
        return when(stats["seen"] > 0, interpolated).otherwise(lower_order_prob)

    return aggregate("steps", lit(_UNSEEN_CHAR_PROBABILITY), interpolate)


def _fit_platt_scaling(histogram: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept to (score, label, count) rows using Newton's method."""
    scores, labels, counts = histogram[np.lexsort(histogram.T)].T
    n_rejected = counts @ labels
    n_accepted = counts @ (1 - labels)
    # Label smoothing keeps the fit finite when the classes are separable or one is missing.
    targets = np.where(
        labels > 0, (n_rejected + 1) / (n_rejected + 2), 1 / (n_accepted + 2)
    )
    design = np.column_stack([scores, np.ones_like(scores)])
    params = np.zeros(2)
    penalty = np.diag([_SLOPE_PENALTY, 1e-9])
    for _ in range(100):
        fitted = 0.5 + 0.5 * np.tanh(0.5 * design @ params)
        gradient = design.T @ (counts * (fitted - targets)) + penalty @ params
        step = np.linalg.solve(
            (design.T * counts * fitted * (1 - fitted)) @ design + penalty, gradient
        )
        params -= step / max(1, np.abs(step).max() / 2)
    return float(params[0]), float(params[1])


def _compute_reliability_bins(
    histogram: np.ndarray, slope: float, intercept: float
) -> tuple[ReliabilityBin, ...]:
    scores, labels, counts = histogram.T
    predicted = 0.5 + 0.5 * np.tanh(0.5 * (slope * scores + intercept))
    bin_ids = np.minimum(10 * predicted, 9).astype(int)
    weights = [counts * (bin_ids == bin_id) for bin_id in np.unique(bin_ids)]
    return tuple(
        ReliabilityBin(int(w.sum()), *np.average([predicted, labels], 1, w).tolist())
        for w in weights
    )
