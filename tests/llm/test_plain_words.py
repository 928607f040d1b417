"""Tests that stem-based encoding matches the tokenizers library and falls back to it when ids could differ."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import BYTE_BPE, WORD_BPE
from tidemark.llm.plain_words import (
    TRAILING_PUNCTUATION,
    LETTERS,
    supports_stem_encoding,
    split_stems_and_suffixes,
)
from tidemark.llm.tokenizer import _Encoder, resolve_tokenizer_path

# Synthetic fragments that cover edge cases in normalisation, pre-tokenization and added-token matching.
EDGE_CASE_FRAGMENTS = [
    "İ",
    "Σ",
    "́",
    "̌",
    "K",
    "\xa0",
    "'s",
    "7",
    "-",
    "</w>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def read_tokenizer_definition(name):
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


def make_token_id_checker(definition):
    encoder = _Encoder(definition)
    reference_tokenizer = Tokenizer.from_str(definition)

    def assert_same_ids(texts):
        expected = [
            encoding.ids
            for encoding in reference_tokenizer.encode_batch(
                texts, add_special_tokens=False
            )
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    return assert_same_ids


@pytest.fixture(scope="module")
def assert_same_ids():
    return make_token_id_checker(read_tokenizer_definition(WORD_BPE))


def test_stem_requires_only_letters_before_trailing_punctuation():
    stems, suffixes = split_stems_and_suffixes(
        pa.array(["Über", "end?!", "a.b,", "...", "it's", "x1"])
    )
    assert stems.to_pylist() == ["Über", "end", "", "", "", ""]
    assert suffixes.to_pylist() == ["", "?!", "a.b,", "...", "it's", "x1"]


def test_only_word_bpe_supports_stem_encoding():
    assert supports_stem_encoding(read_tokenizer_definition(WORD_BPE))
    assert not supports_stem_encoding(read_tokenizer_definition(BYTE_BPE))


def test_encoding_matches_library_for_all_letter_pairs(assert_same_ids):
    assert_same_ids(
        [
            " ".join(first + second for second in LETTERS + TRAILING_PUNCTUATION)
            for first in LETTERS
        ]
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aeJZéÜß  ", *TRAILING_PUNCTUATION, *EDGE_CASE_FRAGMENTS])
        ).map("".join)
    )
)
def test_encoding_matches_library_for_mixed_words(assert_same_ids, texts):
    assert_same_ids(texts)


@pytest.mark.parametrize("change", ["replace", "added token", "missing word end"])
def test_encoding_matches_library_for_modified_tokenizers(change):
    config = json.loads(read_tokenizer_definition(WORD_BPE))
    if change == "replace":
        config["normalizer"]["normalizers"].append(
            {"type": "Replace", "pattern": {"String": "ab"}, "content": "c"}
        )
    elif change == "added token":
        config["added_tokens"].append(
            {**config["added_tokens"][0], "id": 49_408, "content": "ab"}
        )
    else:
        config["model"]["merges"] = []
        config["model"]["vocab"]["unused"] = config["model"]["vocab"].pop("b</w>")
    make_token_id_checker(json.dumps(config))(["Table, crab. cabin", "ab"])
