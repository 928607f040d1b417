"""Fast path that encodes letter-only strings directly with the tokenizer's model.

On single words, the tokenizers library spends two thirds of its time on normalization and pre-tokenization.
With the configuration below, a run of letters is never split and each letter is mapped independently, so both
steps can be replaced by a lookup table.
"""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tidemark.llm import arrays

TRAILING_PUNCTUATION = ".,;:!?"
# Latin and Cyrillic letters. None combines with an adjacent letter, and each lowercases to a single character.
_CHARACTERS = [*map(chr, range(0x180)), *map(chr, range(0x400, 0x460))]
LETTERS = "".join(
    letter for letter in _CHARACTERS if letter.isalpha() and len(letter.lower()) == 1
)

# Standard preprocessing for a lowercasing BPE with an end-of-word suffix, as serialized in a tokenizer file.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_STEMS_PER_TEXT = 200


def supports_stem_encoding(tokenizer_json: str) -> bool:
    """Return whether the tokenizer is guaranteed to encode a word as its stem's tokens followed by its suffix's."""
    config = json.loads(tokenizer_json)
    word_chars = LETTERS + TRAILING_PUNCTUATION
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and bool(config["model"].get("end_of_word_suffix"))
        and all(
            not token["normalized"] and token["content"].strip(word_chars)
            for token in config["added_tokens"]
        )
    )


def split_stems_and_suffixes(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split words into a letter-only stem and trailing punctuation. Any other word is returned whole as the suffix."""
    stems = pc.ascii_rtrim(words, TRAILING_PUNCTUATION)
    suffixes = pc.utf8_ltrim(words, LETTERS)
    is_splittable = pc.equal(
        pc.add(pc.binary_length(stems), pc.binary_length(suffixes)),
        pc.binary_length(words),
    )
    return pc.if_else(is_splittable, stems, ""), pc.if_else(
        is_splittable, suffixes, words
    )


class StemEncoder:
    """Encodes strings of ``LETTERS`` for a tokenizer that passes ``supports_stem_encoding``."""

    def __init__(self, tokenizer: Tokenizer):
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()
        self._spelling = {ord(" "): " "}
        for letter in LETTERS:
            [(pre_tokenized, _)] = tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(letter)
            )
            self._spelling[ord(letter)] = pre_tokenized
        vocabulary = self._model.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    def encode(self, stems: pa.Array) -> pa.ListArray | None:
        """Return each stem's token ids, or None if the end-of-word tokens do not delimit every stem."""
        stem_list = stems.to_pylist()
        is_non_empty = pc.binary_length(stems).to_numpy() > 0
        texts = [
            " ".join(stem_list[i : i + _STEMS_PER_TEXT])
            for i in range(0, len(stem_list), _STEMS_PER_TEXT)
        ]
        encodings = self._model.encode_batch_fast(
            [text.translate(self._spelling) for text in texts]
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        offsets = np.r_[0, np.flatnonzero(self._ends_word[ids]) + 1]
        if len(offsets) != is_non_empty.sum() + 1:
            return None
        return arrays.to_lists(ids, offsets[arrays.lengths_to_offsets(is_non_empty)])
