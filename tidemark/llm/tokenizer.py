"""Fast tokenization with the tokenizers library, encoding each distinct word only once."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tidemark.llm import arrays
from tidemark.llm.plain_words import (
    StemEncoder,
    supports_stem_encoding,
    split_stems_and_suffixes,
)
from tidemark.llm.runtime import (
    make_arrow_udf,
    release_memory,
    sanitize_text,
    worker_state,
)

MAX_CACHED_WORDS = 2_000_000

_WORDS_PER_CALL = 20_000
_WORDS_PER_TEXT = 200
# Whole-text and per-word encoding of these texts differ if a tokenizer preserves whitespace or merges across it.
_PROBE_TEXTS = (
    "of the",
    " New  York ",
    "a\tb\nc\r\nd\ve\ff",
    "it 's 1 2 , .",
    "e ́x",
    "",
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of the named tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class WordCache:
    """Cache of token ids by word. Evicts the newer half when full, since frequent words tend to be cached first."""

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct word, encoding and caching any misses."""
        if max(len(self._words), self._words.nbytes // 32) > self._capacity:
            n_retained = len(self._words) // 2
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        words = distinct_words.cast(pa.binary())
        # Building the hash table on the batch and probing it with the cache is far cheaper than the reverse.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            release_memory()
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(distinct_words.take(misses))]
            )
            release_memory()
            self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._ids.take(cache_indices)


class LibraryTokenizer:
    """A tokenizer whose definition file is read on the driver and broadcast to the executors.

    ``encode`` returns the library's token ids without added special tokens, truncation or padding. Only
    tokenizers that discard whitespace are applied word by word; all others encode whole texts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def vocabulary_size(self) -> int:
        """Return the highest token id plus one."""
        return max(Tokenizer.from_str(self._definition.value).get_vocab().values()) + 1

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.ListArray:
        """Return the token ids of each text, with ``end_id`` appended if given."""
        ids = worker_state(_Encoder, self._definition.value).encode(texts)
        if end_id is None:
            return ids
        values, offsets = arrays.flatten(ids)
        return arrays.to_lists(
            np.insert(values, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )


def with_token_ids(
    docs: DataFrame, path: str, end_id: int | None = None, text: str = "text"
) -> DataFrame:
    """Add ``token_ids``: the full text encoded by the tokenizer at ``path``, with ``end_id`` appended if given.

    Null text is treated as empty.
    """
    tokenizer = LibraryTokenizer(docs.sparkSession, path)
    encode_udf = make_arrow_udf(
        docs.sparkSession, lambda texts: tokenizer.encode(texts, end_id), "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(sanitize_text(text)))


class _Encoder:
    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = next(
            iter(self._tokenizer.get_added_tokens_decoder().items()), None
        )
        self._stems = (
            StemEncoder(self._tokenizer) if supports_stem_encoding(definition) else None
        )
        self._memo = (
            WordCache(self._encode_words) if self._drops_white_space() else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._memo is None:
            return self._encode_each(texts.to_pylist())
        words = arrays.split_words(texts)
        return arrays.concat_list_groups(
            self._memo.ids_of(words.distinct).take(words.codes), words.offsets
        )

    def _drops_white_space(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return all(
            token.content.split() == [token.content] for token in added_tokens
        ) and all(
            self._encode_each([probe]).values == self._encode_each(probe.split()).values
            for probe in _PROBE_TEXTS
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        return pa.concat_arrays([self._encode_by_stems(batch) for batch in batches])

    def _encode_by_stems(self, words: pa.Array) -> pa.ListArray:
        """Encode stems directly with the model when that yields the same ids; use the full pipeline for the rest."""
        if self._stems is not None:
            stems, suffixes = (
                part.dictionary_encode() for part in split_stems_and_suffixes(words)
            )
            if (stem_ids := self._stems.encode(stems.dictionary)) is not None:
                part_ids = pa.concat_arrays(
                    [stem_ids, self._encode_joined(suffixes.dictionary.to_pylist())]
                )
                interleaved = np.column_stack(
                    [
                        stems.indices.to_numpy(),
                        len(stem_ids) + suffixes.indices.to_numpy(),
                    ]
                ).ravel()
                return arrays.concat_list_groups(
                    part_ids.take(interleaved), np.arange(0, len(interleaved) + 1, 2)
                )
        return self._encode_joined(words.to_pylist())

    def _encode_joined(self, words: list[str]) -> pa.ListArray:
        """Encode many words as one text, delimited by an added token, which halves the library's overhead."""
        if self._separator is not None:
            separator_id, separator = self._separator
            delimiter = f" {separator.content} "
            texts = [
                delimiter.join(words[i : i + _WORDS_PER_TEXT]) + delimiter
                for i in range(0, len(words), _WORDS_PER_TEXT)
            ]
            ids = self._encode_each(texts).values.to_numpy()
            word_ends = np.flatnonzero(ids == separator_id)
            if len(word_ends) == len(words):
                return arrays.to_lists(
                    np.delete(ids, word_ends),
                    np.r_[0, word_ends - np.arange(len(word_ends))],
                )
        return self._encode_each(words)

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return arrays.to_lists(
            np.fromiter(chain.from_iterable(ids), np.int32),
            arrays.lengths_to_offsets([*map(len, ids)]),
        )
