"""Log template mining, used to suggest new topics.

Numbers and ids are masked first. Lines that differ in exactly one word are then merged by replacing
that word with ``<*>``, repeating until convergence. Lines are grouped by a hash of their other tokens,
which avoids pairwise comparison.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    floor,
    length,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tidemark.functions.log_lines import mask_identifiers
from tidemark.operators.joins import salted_lookup_join
from tidemark.workspace import ScratchSpace, materialize

WILDCARD = "<*>"
MIN_VARIANTS = 4

_LETTER_PATTERN = r"[\p{L}\p{M}]"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}]"


def mine_templates(documents: DataFrame, min_variants: int = MIN_VARIANTS) -> DataFrame:
    """Assign every document to a template.

    A message's template is the concatenation of its line templates, with duplicates such as stack trace
    frames removed. A word becomes a wildcard when at least ``min_variants`` distinct words occur at its
    position. Returns ``id``, ``template_id``, ``template``, ``template_documents`` and ``needle``: the
    template's longest literal substring, which a topic can use as a search term.
    """
    masked = documents.select(
        "id", mask_identifiers(coalesce("message", lit(""))).alias("shape")
    )
    masked = materialize(masked.withColumn("shape_id", md5("shape")), "message-shapes")
    shape_counts = masked.groupBy("shape_id", "shape").agg(
        count("*").alias("documents")
    )
    exploded_lines = posexplode(split("shape", r"\r\n|\r|\n")).alias("line_no", "line")
    ordered_templates = sort_array(collect_list(struct("line_no", "line_template")))[
        "line_template"
    ]
    with ScratchSpace() as scratch:
        lines = scratch.store(
            shape_counts.select("shape_id", "documents", exploded_lines),
            "message-lines",
        )
        templates = (
            salted_lookup_join(
                lines,
                _merge_lines(lines.select("line").distinct(), min_variants, scratch),
                "line",
            )
            .groupBy("shape_id", "documents")
            .agg(array_join(array_distinct(ordered_templates), "\n").alias("template"))
        )
        templates = materialize(
            templates.withColumn("template_id", md5("template")), "templates"
        )

    doc_counts = templates.groupBy("template_id").agg(
        F.sum("documents").alias("template_documents")
    )
    enriched = salted_lookup_join(templates, doc_counts, "template_id").withColumn(
        "needle", _longest_literal("template")
    )
    assigned = salted_lookup_join(masked.select("id", "shape_id"), enriched, "shape_id")
    return assigned.select(
        "id", "template_id", "template", "template_documents", "needle"
    )


def _merge_lines(
    lines: DataFrame, min_variants: int, scratch: ScratchSpace
) -> DataFrame:
    """Map each distinct ``line`` to its ``line_template``. Every iteration adds wildcards, so the loop terminates."""
    tokens = regexp_extract_all(
        "line", lit(f"{_LETTER_PATTERN}+|{_NON_LETTER_PATTERN}+"), 0
    )
    current = scratch.store(lines.select("line", tokens.alias("tokens")), "line-tokens")
    while True:
        variable_positions = scratch.store(
            _find_variable_positions(current, min_variants), "variable-places"
        )
        if variable_positions.isEmpty():
            return current.select(
                "line", array_join("tokens", "").alias("line_template")
            )
        masked_tokens = transform(
            "tokens",
            lambda token, pos: when(array_contains("places", pos), WILDCARD).otherwise(
                token
            ),
        )
        joined = current.join(variable_positions, md5("line") == col("line_id"), "left")
        updated = scratch.store(
            joined.select("line", masked_tokens.alias("tokens")), "line-tokens"
        )
        scratch.release(current, variable_positions)
        current = updated


def _find_variable_positions(lines: DataFrame, min_variants: int) -> DataFrame:
    """Return, per line, the positions of words that vary across otherwise identical lines."""
    tokens = col("tokens")
    literal_count = size(
        F.filter(tokens, lambda token: token.rlike(f"^{_LETTER_PATTERN}"))
    )
    wildcard_count = size(F.filter(tokens, lambda token: token == WILDCARD))
    hashes = transform(tokens, lambda token, pos: xxhash64(token, pos))
    # Keep at least half of a line's words literal; otherwise short lines would all collapse into one template.
    line_stats = lines.select(
        md5("line").alias("line_id"),
        "tokens",
        aggregate(hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)).alias(
            "line_hash"
        ),
        floor((literal_count - wildcard_count) / 2).cast("int").alias("spare_words"),
    )
    words = line_stats.select(
        "line_id",
        "line_hash",
        "spare_words",
        posexplode("tokens").alias("place", "token"),
    )
    words = words.filter(
        col("token").rlike(f"^{_LETTER_PATTERN}") | (col("token") == WILDCARD)
    ).withColumn(
        "context",
        xxhash64(col("line_hash").bitwiseXOR(xxhash64("token", "place")), "place"),
    )

    contexts = words.groupBy("context").agg(
        count_distinct("token").alias("variants"),
        bool_or(col("token") == WILDCARD).alias("is_open"),
    )
    variable_contexts = contexts.filter(
        (col("variants") >= min_variants) | col("is_open")
    )
    candidates = words.filter((col("token") != WILDCARD) & (col("spare_words") > 0))
    ranked_positions = sort_array(
        collect_list(struct("is_open", "variants", "place")), asc=False
    )["place"]
    positions = F.slice(ranked_positions, 1, col("spare_words")).alias("places")
    return (
        salted_lookup_join(candidates, variable_contexts, "context")
        .groupBy("line_id", "spare_words")
        .agg(positions)
    )


def _longest_literal(template_col: str) -> Column:
    literals = split(template_col, rf"{re.escape(WILDCARD)}|#|\n")
    return array_max(
        transform(literals, lambda text: struct(length(text), text.alias("text")))
    )["text"]
