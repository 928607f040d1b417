"""Byte-level BPE encoding and decoding, using a segment tree to select the merges for each piece (pre-token).

Each leaf stores the rank of an adjacent pair, with its position in the low bits, and each internal node
stores the minimum of its children. The root is therefore the leftmost pair with the lowest rank. A
merge updates three leaves and their ancestors, so a piece of n bytes takes O(n log n) time.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, normalizers

from tidemark.llm import arrays
from tidemark.llm.runtime import make_arrow_udf, sanitize_text, worker_state
from tidemark.llm.tokenizer import WordCache
from tidemark.operators.columns import exact_column

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
_SURROGATE_START = 0xD800
_NO_PAIR = np.iinfo(np.int64).max
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
# Vectorising merges with NumPy only pays off when a batch has enough trees of the same size.
_TREES_PER_STEP = 24
_LEAVES_PER_STEP = 2**17


def bpe_encode(df: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add a ``token_ids`` column for each full text, matching the tokenizers library with ``add_special_tokens=False``.

    Added tokens that appear in the text are encoded as their own ids. Null text is treated as empty and yields no
    ids. The row count is preserved, including for empty input. A task needs memory on the order of tens of times
    the size of its longest text.
    """
    codec = BroadcastCodec(df.sparkSession, tokenizer_file)
    encode_udf = make_arrow_udf(
        df.sparkSession, lambda texts: codec.get().encode(texts), "array<int>"
    )
    return df.withColumn("token_ids", encode_udf(sanitize_text(text)))


def bpe_decode(
    df: DataFrame, tokenizer_file: str, token_ids: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text for each list of token ids, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = BroadcastCodec(df.sparkSession, tokenizer_file)
    decode_udf = make_arrow_udf(
        df.sparkSession, lambda ids: codec.get().decode(ids), "string"
    )
    return df.withColumn(
        "decoded", decode_udf(exact_column(token_ids).cast("array<int>"))
    )


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """An array-backed byte-level BPE vocabulary. Merge ``i`` has rank ``i`` and maps ``pairs[i]`` to ``merged[i]``."""

    token_bytes: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    added: dict[str, int]
    classes: np.ndarray

    @classmethod
    def parse(cls, tokenizer_json: str) -> Vocabulary:
        """Parse the tokenizers library's JSON format, rejecting unsupported settings that would change the output."""
        config = json.loads(tokenizer_json)
        _validate_tokenizer_config(config)
        token_to_id = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(alphabet)}
        token_bytes = [b""] * (max([*token_to_id.values(), *added_tokens.values()]) + 1)
        for token, token_id in (token_to_id | added_tokens).items():
            is_byte_level = all(symbol in symbol_to_byte for symbol in token)
            token_bytes[token_id] = (
                bytes(map(symbol_to_byte.get, token))
                if is_byte_level
                else token.encode()
            )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        return cls(
            pa.array(token_bytes, pa.binary()),
            np.array([token_to_id[symbol] for symbol in alphabet], np.int64),
            np.array(
                [
                    token_to_id[left] << _POSITION_BITS | token_to_id[right]
                    for left, right in merges
                ],
                np.int64,
            ),
            np.array([token_to_id[left + right] for left, right in merges], np.int64),
            added_tokens,
            _build_character_classes(),
        )


class BpeCodec:
    """Batch BPE encoder and decoder that caches the merge result for each distinct piece."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self._memo = vocabulary, WordCache(self.merge_pieces)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to token ids, mapping each occurrence of an added token to its own id."""
        added_tokens = self.vocabulary.added
        if not any(
            pc.any(pc.match_substring(texts, token)).as_py() for token in added_tokens
        ):
            return self.encode_ordinary(texts)
        pattern = re.compile(
            "("
            + "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            + ")"
        )
        parts_per_text = [pattern.split(text) for text in texts.to_pylist()]
        parts = [part for text_parts in parts_per_text for part in text_parts]
        added_ids = pa.array(
            [[added_tokens[part]] if part in added_tokens else None for part in parts],
            pa.list_(pa.int32()),
        )
        ids = pc.coalesce(added_ids, self.encode_ordinary(pa.array(parts, pa.string())))
        return arrays.concat_list_groups(
            ids, arrays.lengths_to_offsets([*map(len, parts_per_text)])
        )

    def encode_ordinary(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to token ids, treating added tokens as plain text."""
        pieces, offsets = pre_tokenize(texts, self.vocabulary.classes)
        encoded = pieces.dictionary_encode()
        return arrays.concat_list_groups(
            self._memo.ids_of(encoded.dictionary).take(encoded.indices), offsets
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        token_bytes = self.vocabulary.token_bytes
        ids = token_ids.flatten()
        in_vocabulary = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes))
        )
        data, token_offsets = arrays.utf8_bytes(
            token_bytes.take(pc.if_else(in_vocabulary, ids, None)).fill_null(b"")
        )
        text_offsets = token_offsets[
            arrays.lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        texts = [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(text_offsets, text_offsets[1:], strict=False)
        ]
        return pa.array(texts, pa.string())

    def merge_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Apply BPE merges until none remain and return each piece's token ids. Pieces must be non-empty."""
        data, offsets = arrays.utf8_bytes(pieces)
        symbols = self.vocabulary.byte_ids[data]
        lengths = np.diff(offsets)
        depths = np.ceil(np.log2(lengths)).astype(int)
        for depth in np.unique(depths[depths > 0]).tolist():
            piece_indices = np.flatnonzero(depths == depth)
            for chunk in np.array_split(
                piece_indices,
                min(
                    len(piece_indices),
                    -(-(len(piece_indices) << depth) // _LEAVES_PER_STEP),
                ),
            ):
                positions = arrays.concat_ranges(offsets[chunk], lengths[chunk])
                merge_fn = (
                    self._merge_together
                    if len(chunk) >= _TREES_PER_STEP
                    else self._merge_one_by_one
                )
                symbols[positions] = merge_fn(symbols[positions], lengths[chunk], depth)
        keep_mask = symbols >= 0
        return arrays.to_lists(
            symbols[keep_mask].astype(np.int32),
            arrays.lengths_to_offsets(arrays.segment_sums(keep_mask, offsets)),
        )

    def _merge_together(
        self, symbols: np.ndarray, lengths: np.ndarray, depth: int
    ) -> np.ndarray:
        """Apply merges to many pieces at once with vectorised operations. Symbols consumed by a merge become -1.

        Each piece occupies ``2 << depth`` slots in every array, with its tree nodes starting at slot 1 and its
        symbols at the leaf positions. The surrounding slots are padded with -1, which never matches a merge.
        """
        width = 1 << depth
        tree_offsets = np.arange(len(lengths)) * 2 * width
        leaves = arrays.concat_ranges(tree_offsets + width, lengths)
        slots = np.full(2 * width * len(lengths) + 1, -1)
        slots[leaves] = symbols
        next_pos = np.arange(len(slots)) + 1
        prev_pos = np.arange(len(slots)) - 1
        tree = np.full(len(slots), _NO_PAIR)
        tree[leaves] = self._keys(slots[leaves], slots[leaves + 1], leaves)
        nodes = tree[:-1].reshape(-1, 2 * width)
        for level in reversed(range(depth)):
            children = nodes[:, 2 << level : 4 << level]
            nodes[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        while len(tree_offsets := tree_offsets[tree[tree_offsets + 1] != _NO_PAIR]):
            roots = tree[tree_offsets + 1]
            left = roots & _POSITION_MASK
            right = next_pos[left]
            slots[left], slots[right] = (
                self.vocabulary.merged[roots >> _POSITION_BITS],
                -1,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed_leaves = np.stack(
                [np.maximum(prev_pos[left], tree_offsets + width), left, right]
            )
            tree[changed_leaves] = self._keys(
                slots[changed_leaves], slots[next_pos[changed_leaves]], changed_leaves
            )
            node = changed_leaves - tree_offsets
            for _ in range(depth):
                min_keys = np.minimum(
                    tree[tree_offsets + node], tree[tree_offsets + (node ^ 1)]
                )
                node >>= 1
                tree[tree_offsets + node] = min_keys
        return slots[leaves]

    def _merge_one_by_one(
        self, symbols: np.ndarray, lengths: np.ndarray, depth: int
    ) -> np.ndarray:
        """Apply merges to one piece at a time using Python lists. Used for small groups, such as very long pieces."""
        pieces = np.split(symbols, np.cumsum(lengths)[:-1])
        return np.concatenate(
            [self._merge_one(piece.tolist(), 1 << depth) for piece in pieces]
        )

    def _merge_one(self, symbols: list[int], width: int) -> list[int]:
        ranks, size = self._ranks, len(symbols)
        symbols.append(-1)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        tree = [_NO_PAIR] * (2 * width)

        def update_tree(position: int) -> None:
            rank = ranks.get(
                symbols[position] << _POSITION_BITS | symbols[next_pos[position]]
            )
            node = width + position
            key = _NO_PAIR if rank is None else rank << _POSITION_BITS | position
            while node and tree[node] != key:
                tree[node], key = key, min(key, tree[node ^ 1])
                node >>= 1

        for position in range(size):
            update_tree(position)
        while (root := tree[1]) != _NO_PAIR:
            left = root & _POSITION_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = (
                int(self.vocabulary.merged[root >> _POSITION_BITS]),
                -1,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (max(prev_pos[left], 0), left, right):
                update_tree(position)
        return symbols[:size]

    def _keys(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the leaf key (packed rank and position) for each symbol pair, or ``_NO_PAIR`` if it has no merge."""
        ranks = self._pair_index.get_indexer(
            (left << _POSITION_BITS | right).ravel()
        ).reshape(left.shape)
        return np.where(ranks < 0, _NO_PAIR, ranks << _POSITION_BITS | positions)

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self.vocabulary.pairs)

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.vocabulary.pairs.tolist())}


class BroadcastCodec:
    """Parses a tokenizer file on the driver and broadcasts its vocabulary to the executors."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        vocabulary = _parse_vocabulary(Path(tokenizer_file).read_text(encoding="utf-8"))
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def get(self) -> BpeCodec:
        """Return this worker's codec, whose cache is reused across tasks."""
        return worker_state(BpeCodec, self._vocabulary.value)


def pre_tokenize(
    texts: pa.Array, char_classes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    r"""Split texts into pieces that merges never cross, returning the pieces as bytes and the per-text offsets.

    Pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``,
    computed for the whole batch at once.
    """
    code_points, offsets = arrays.code_points(texts)
    char_class = char_classes[code_points]
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[offsets] = True
    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= char_class[1:] != char_class[:-1]
    # Split off the last whitespace character before non-whitespace text. If it is a space, it prefixes the next piece.
    last_spaces = np.flatnonzero(
        (char_class[:-1] == _SPACE) & (char_class[1:] != _SPACE) & ~is_text_start[1:-1]
    )
    is_piece_start[last_spaces] = True
    is_piece_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_piece_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + distance]]
            matches = matches[code_points[matches + distance] == ord(letter)]
        is_piece_start[matches + 1], is_piece_start[matches + len(suffix) + 1] = (
            False,
            True,
        )

    data = arrays.utf8_bytes(texts)[0]
    char_offsets = np.flatnonzero(is_piece_start)
    byte_offsets = np.flatnonzero(np.r_[(data & 0xC0) != 0x80, True])[char_offsets]
    return arrays.to_binary_array(data, byte_offsets), np.searchsorted(
        char_offsets, offsets
    )


_parse_vocabulary = lru_cache(maxsize=1)(Vocabulary.parse)


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-character table. Visible characters map to themselves, the rest to U+0100 onwards."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


@cache
def _build_character_classes() -> np.ndarray:
    """Classify every code point using the tokenizers library, so the result matches its Unicode version."""
    char_classes = np.full(0x110000, _OTHER, np.uint8)
    blocks = [
        "".join(map(chr, range(start, start + 0x800)))
        for start in range(0, len(char_classes), 0x800)
        if start != _SURROGATE_START
    ]
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        class_filter = normalizers.Replace(Regex(f"[^{pattern}]+"), "")
        for block in blocks:
            char_classes[[*map(ord, class_filter.normalize_str(block))]] = char_class
    return char_classes


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("only plain byte-level BPE is supported")
