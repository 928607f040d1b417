"""Per-text counts from which the quality classifier and the quality rules compute their ratios."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from tidemark.llm import arrays
from tidemark.llm.runtime import make_arrow_udf, sanitize_text

SYMBOLS = "#*$%&|<>"
SENTENCE_MARKS = ".,;:?"
REPEAT_WINDOW = 3
SHORT_WORD = 3

TEXT_METRICS = {
    "n_words": "runs of characters other than blank and tab to carriage return",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that the text holds more than once",
    "n_lines": "lines with a word",
    "n_letters": "letters",
    "n_capitals": "upper-case letters",
    "n_digits": "digits and other numerals",
    "n_sentence_marks": "characters among SENTENCE_MARKS",
    "n_distinct_words": "different words",
    "top_word_count": "occurrences of the most frequent word",
    "n_short_words": "words of at most SHORT_WORD characters",
    "n_letterless_words": "words without a letter",
}

_LETTER, _CAPITAL, _DIGIT, _SYMBOL, _MARK = (1 << bit for bit in range(5))


def text_counts_column(spark: SparkSession, text_column: str) -> Column:
    """Return a struct column with the ``TEXT_METRICS`` of a text column. All counts are zero for null text."""
    result_type = "struct<" + ", ".join(f"{name} long" for name in TEXT_METRICS) + ">"
    counts_udf = make_arrow_udf(
        spark,
        lambda texts: pa.record_batch(compute_text_counts(texts)).to_struct_array(),
        result_type,
    )
    return counts_udf(sanitize_text(text_column))


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``TEXT_METRICS`` for a batch of texts."""
    words = arrays.split_words(texts)
    code_points, word_offsets = arrays.code_points(words.distinct)
    flags = _build_character_flags()[code_points]
    word_lengths = np.diff(word_offsets)

    def count_per_word(flag: int) -> np.ndarray:
        return arrays.segment_sums((flags & flag) > 0, word_offsets, np.int32)

    def sum_per_text(distinct_word_values: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(distinct_word_values[words.codes], words.offsets)

    letter_counts = count_per_word(_LETTER)
    counts = {
        "n_words": words.counts,
        "word_chars": sum_per_text(word_lengths),
        "n_symbols": sum_per_text(count_per_word(_SYMBOL)),
        "n_letters": sum_per_text(letter_counts),
        "n_capitals": sum_per_text(count_per_word(_CAPITAL)),
        "n_digits": sum_per_text(count_per_word(_DIGIT)),
        "n_sentence_marks": sum_per_text(count_per_word(_MARK)),
        "n_short_words": sum_per_text(word_lengths <= SHORT_WORD),
        "n_letterless_words": sum_per_text(letter_counts == 0),
        **_compute_line_counts(texts),
        **_compute_repetition_counts(words),
    }
    return {name: counts[name] for name in TEXT_METRICS}


def _compute_line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_indices = arrays.parent_indices(
        arrays.lengths_to_offsets(lines_by_text.value_lengths().to_numpy())
    )[has_word]
    codes = lines.dictionary_encode().indices.to_numpy()[has_word]
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct_lines = np.bincount(
        np.unique_counts(text_indices << 32 | codes).values >> 32, minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct_lines}


def _compute_repetition_counts(words: arrays.WordBatch) -> dict[str, np.ndarray]:
    """Count unigrams, bigrams and trigrams per text, extending only repeated n-grams since no others can repeat."""
    n_texts = len(words.counts)
    text_indices = arrays.parent_indices(words.offsets)
    word_keys, ngram_ids, ngram_counts = np.unique(
        text_indices << 32 | words.codes, return_inverse=True, return_counts=True
    )
    top_word_count = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_count, word_keys >> 32, ngram_counts)

    starts = np.arange(len(text_indices))
    for shift in range(1, REPEAT_WINDOW):
        can_extend = (ngram_counts[ngram_ids] > 1) & (
            starts + shift < words.offsets[text_indices[starts] + 1]
        )
        starts = starts[can_extend]
        extended_keys = ngram_ids[can_extend] << 32 | words.codes[starts + shift]
        _, ngram_ids, ngram_counts = np.unique(
            extended_keys, return_inverse=True, return_counts=True
        )
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[
        starts[ngram_counts[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return {
        "n_distinct_words": np.bincount(word_keys >> 32, minlength=n_texts),
        "top_word_count": top_word_count,
        "n_repeat_words": arrays.segment_sums(is_repeated, words.offsets),
    }


@cache
def _build_character_flags() -> np.ndarray:
    flags_by_category = {
        "Lu": _LETTER | _CAPITAL,
        "Nd": _DIGIT,
        "Nl": _DIGIT,
        "No": _DIGIT,
    }
    flags_by_category |= dict.fromkeys(("Ll", "Lt", "Lm", "Lo", "Mn", "Mc"), _LETTER)
    categories = map(unicodedata.category, map(chr, range(0x110000)))
    flags = np.fromiter(
        (flags_by_category.get(category, 0) for category in categories), np.uint8
    )
    flags[[*map(ord, SYMBOLS)]] = _SYMBOL
    flags[[*map(ord, SENTENCE_MARKS)]] = _MARK
    return flags
