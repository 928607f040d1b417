"""Synthetic test corpus: prose built from pseudo-words, low-quality text and edge cases."""

from __future__ import annotations

from functools import cache
from random import Random

from tokenizers import Tokenizer

from tests.support import create_df
from tidemark.llm.tokenizer import resolve_tokenizer_path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "\n\t\x0b\x0c\r",
        "a",
        "A b",
        " lead and trail  ",
        "tab\tand\r\nline",
    ],
    *[
        "no\xa0break em\x1c\x85",
        "it's he'll we've 'd ''s 'S I'm'll",
        "x  y   z \n w\n\n",
        "12 3.5e7 ٣٤ ½",
    ],
    *["naïve é ́ İstanbul ΟΔΟΣ ß", "日本語のテキスト 🚀🚀 👩‍👧"],
    "\x00 nul \x7f \U000e0001 \U00016ea0",
    *[
        "<|endoftext|>",
        "a<|endoftext|> <|ENDOFTEXT|>b",
        "<|startoftext|> <|startoftext|>",
        "#*$%&|<> !!! ...",
    ],
    *[
        "same line\nsame line\n\n\nsame line \nsame line",
        "a" * 20_000,
        "ab" * 3_000 + " " * 700 + "-" * 999,
    ],
    "one two three " * 9_000,
]

_SYLLABLES = ["ka", "lo", "mi", "ten", "ru", "sa", "vin", "do", "pe", "ar", "ul", "ne"]


def words(random: Random, count: int) -> list[str]:
    """Generate ``count`` pseudo-words, with shorter words occurring more often."""
    return [
        "".join(random.choices(_SYLLABLES, k=random.choice([1, 1, 2, 3, 4])))
        for _ in range(count)
    ]


def prose(random: Random, count: int) -> str:
    """Generate a text of ``count`` words with punctuation and line breaks."""
    separators = random.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=count)
    return "".join(
        word + separator
        for word, separator in zip(words(random, count), separators, strict=True)
    ).capitalize()


def junk(random: Random, count: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, a navigation menu or a repeated phrase."""
    sample_words = words(random, count)
    variants = [
        "!! ".join(sample_words).upper(),
        "### ".join(sample_words),
        " | ".join(sample_words),
        " ".join(sample_words[:2] * (count // 2)),
    ]
    return random.choice(variants)


def documents(spark, texts, num_partitions: int = 2):
    """Create a DataFrame from ``texts``, using each text's index as its ``doc_id``."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(
        num_partitions
    )


@cache
def library(name: str) -> Tokenizer:
    """Load the reference tokenizer with the Hugging Face ``tokenizers`` library."""
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Encode the full text with the reference tokenizer and return its token IDs."""
    return library(name).encode(text or "", add_special_tokens=False).ids
