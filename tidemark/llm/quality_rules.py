"""Quality rules with cutoffs calibrated to bound the false rejection rate in every stratum.

This follows Angelopoulos et al., "Learn then test", 2021. One third of the labelled documents is used to propose
a cutoff per rule. Relaxing all cutoffs in steps gives a sequence of nested rule sets. The other two thirds are
a holdout for testing those sets per stratum with the exact binomial test, from most to least lenient, until one
fails. Fixed-sequence testing needs no correction within a stratum; a Bonferroni correction applies across strata.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import lgamma
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    lit,
    max_by,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tidemark.llm.labels import labelled
from tidemark.llm.runtime import make_arrow_udf, unique_column_name
from tidemark.llm.text_statistics import text_counts_column
from tidemark.operators.columns import exact_column
from tidemark.operators.joins import broadcast_or_salted_join
from tidemark.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each rule rejects a text when the ratio of the first count to the second exceeds the rule's cutoff.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "n_letters"),
    "digits": ("n_digits", "word_chars"),
    "letterless_words": ("n_letterless_words", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
# Each level raises a proposed cutoff by this fraction of its distance to 100%. Ordered from most to least lenient.
RELAXATION_LEVELS = (0.8, 0.6, 0.4, 0.3, 0.2, 0.1, 0.05, 0.02, 0.0)

_GRID_STEPS = 200
# When proposing a cutoff, rejecting one good document offsets the gain from rejecting this many bad ones.
_FALSE_REJECTION_COST = 3


@dataclass(frozen=True)
class Calibration:
    """The proposed ``cutoffs`` by rule and the certified relaxation level for each stratum.

    ``strata`` contains the ``stratum``, its number of good holdout documents (``n_good``), the selected
    ``relaxation``, the number of those documents rejected at that level (``n_rejected``) and the test's
    ``p_value``. Strata where no level passed the test are omitted.
    """

    cutoffs: dict[str, float]
    strata: DataFrame


def calibrate_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    stratum: str = "lang",
    label: str = "quality",
    max_false_rejection: float = 0.05,
    error_probability: float = 0.1,
) -> Calibration:
    """Calibrate rule cutoffs on all documents that ``labels`` marks as good (1) or bad (0).

    With probability at least ``1 - error_probability``, in all strata simultaneously, the calibrated rules reject
    at most ``max_false_rejection`` of the good documents that pass the fixed base rules. Null is treated as a
    separate stratum. Calibrated rules are disabled for strata with too few labels to establish this bound, and
    rules with no net gain are dropped.
    """
    spark = docs.sparkSession
    columns = [
        exact_column(stratum).cast("string").alias("stratum"),
        text_counts_column(spark, text).alias("counts"),
    ]
    examples = labelled(docs, labels, doc_id, label, *columns).filter(
        ~_fails_base_rules(col("counts"))
    )
    examples = materialize(examples.distinct(), "rule-examples")
    is_train = pmod(xxhash64("doc_id"), lit(3)) == 0
    cutoffs = _propose_cutoffs(examples.filter(is_train))

    holdout = examples.filter(~is_train & (col("label") == 1))
    rejections = [
        count_if(_violates_any_rule(col("counts"), cutoffs, lit(level)))
        for level in RELAXATION_LEVELS
    ]
    stratum_counts = holdout.groupBy("stratum").agg(
        F.count("*").alias("n_good"), array(*rejections).alias("rejections")
    )
    alpha = error_probability / max(1, stratum_counts.count())

    def compute_p_values(n_rejected: pa.Array, n_good: pa.Array) -> pa.Array:
        tests = zip(n_rejected.to_pylist(), n_good.to_pylist(), strict=True)
        return pa.array(
            [binomial_cdf(*test, max_false_rejection) for test in tests], pa.float64()
        )

    level_counts = stratum_counts.select(
        "stratum", "n_good", posexplode("rejections").alias("rung", "n_rejected")
    )
    tested = level_counts.withColumn(
        "p_value",
        make_arrow_udf(spark, compute_p_values, "double")("n_rejected", "n_good"),
    )
    # The rule sets are nested, so p-values never decrease with stricter levels and the passing levels form a prefix.
    outcome = struct(
        "n_good",
        lit(list(RELAXATION_LEVELS))[col("rung")].alias("relaxation"),
        "n_rejected",
        "p_value",
    )
    passed = (
        tested.filter(col("p_value") <= alpha)
        .groupBy("stratum")
        .agg(max_by(outcome, "rung").alias("last"))
    )
    return Calibration(
        cutoffs, materialize(passed.select("stratum", "last.*"), "rule-strata")
    )


def apply_rules(
    docs: DataFrame, calibration: Calibration, text: str = "text", stratum: str = "lang"
) -> DataFrame:
    """Add the ``BASE_COUNTS`` of each full text, ``base_failed``, the calibrated ``broken_rules`` and ``kept``.

    A text fails the base rules if it is null, has fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEAT_PERCENT`` of it is repeated. Rows are evaluated independently, so duplicates get the same result.
    """
    join_key, relaxation_col, counts_col = (
        unique_column_name(docs, name)
        for name in ("rule_stratum", "relaxation", "counts")
    )
    stratum_levels = calibration.strata.select(
        _stratum_key("stratum"), "relaxation"
    ).toDF(join_key, relaxation_col)
    keyed = docs.withColumn(join_key, _stratum_key(stratum))
    joined = broadcast_or_salted_join(
        keyed, stratum_levels, join_key, "left"
    ).withColumn(counts_col, text_counts_column(docs.sparkSession, text))

    violations = _rule_violations(
        col(counts_col), calibration.cutoffs, col(relaxation_col)
    )
    rule_names = array(
        *[when(is_violated, rule) for rule, is_violated in violations.items()]
    ).cast("array<string>")
    base_failed = _fails_base_rules(col(counts_col))
    violated_rules = array_compact(rule_names)
    result_columns = {
        "base_failed": base_failed,
        "broken_rules": violated_rules,
        "kept": ~base_failed & (size(violated_rules) == 0),
    }
    evaluated = joined.withColumns(
        {name: col(counts_col)[name] for name in BASE_COUNTS} | result_columns
    )
    return evaluated.drop(join_key, relaxation_col, counts_col)


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return the exact P(X <= ``successes``), the p-value for the null hypothesis that rate >= ``probability``."""
    counts = np.arange(successes + 1)
    log_coefficients = lgamma(trials + 1) - np.array(
        [lgamma(count + 1) + lgamma(trials - count + 1) for count in counts]
    )
    log_terms = (
        log_coefficients
        + counts * np.log(probability)
        + (trials - counts) * np.log1p(-probability)
    )
    return min(1.0, float(np.exp(np.logaddexp.reduce(log_terms))))


def _stratum_key(column: str) -> Column:
    """Build a null-safe join key, so that null is treated as a separate stratum."""
    return coalesce(concat(lit("="), exact_column(column).cast("string")), lit(""))


def _fails_base_rules(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _rule_ratio(counts: Column, rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return counts[numerator] / greatest(counts[denominator], lit(1))


def _rule_violations(
    counts: Column, cutoffs: dict[str, float], relaxation: Column
) -> dict[str, Column]:
    return {
        rule: _rule_ratio(counts, rule) > cutoff + relaxation * (1 - cutoff)
        for rule, cutoff in cutoffs.items()
    }


def _violates_any_rule(
    counts: Column, cutoffs: dict[str, float], relaxation: Column
) -> Column:
    return reduce(
        or_, _rule_violations(counts, cutoffs, relaxation).values(), lit(False)
    )


def _propose_cutoffs(examples: DataFrame) -> dict[str, float]:
    """Grid-search each rule's highest-gain cutoff, taking the median of ties. Omit rules with no positive gain."""
    steps = array(
        *[ceil(_rule_ratio(col("counts"), rule) * _GRID_STEPS) for rule in RULES]
    )
    gain = F.sum(when(col("label") == 0, 1).otherwise(-_FALSE_REJECTION_COST))
    histogram = (
        examples.select("label", posexplode(steps).alias("rule", "step"))
        .groupBy("rule", "step")
        .agg(gain)
    )
    gains = np.zeros((len(RULES), _GRID_STEPS + 1))
    for rule_index, step, step_gain in histogram.collect():
        gains[rule_index, :step] += step_gain
    return {
        rule: float(
            np.quantile(
                np.flatnonzero(rule_gains == rule_gains.max()), 0.5, method="higher"
            )
        )
        / _GRID_STEPS
        for rule, rule_gains in zip(RULES, gains, strict=True)
        if rule_gains.max() > 0
    }
