"""Tests that encoding matches the tokenizers library and that token files round-trip exactly."""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    WORD_BPE,
    documents,
    library,
    reference_token_ids,
    prose,
)
from tests.support import create_df, records
from tidemark.llm import bpe, token_files
from tidemark.llm.token_files import (
    TokenFile,
    pack_bits,
    read_token_files,
    unpack_bits,
    write_file,
    write_token_files,
)
from tidemark.llm.tokenizer import WordCache, resolve_tokenizer_path, with_token_ids

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"'stmdrevl aA1é.\n\t\xa0🚀", "'re", "  ", "<|endoftext|>"]
)
EDGE_CASE_TEXT = st.lists(
    EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def codec():
    return bpe.BpeCodec(
        bpe.Vocabulary.parse(
            Path(resolve_tokenizer_path(BYTE_BPE)).read_text(encoding="utf-8")
        )
    )


class TestBpe:
    @settings(max_examples=300)
    @given(st.lists(EDGE_CASE_TEXT, max_size=6))
    def test_encode_matches_library_for_arbitrary_batches(self, codec, texts):
        ids = codec.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == [
            reference_token_ids(BYTE_BPE, text) for text in texts
        ]
        assert codec.decode(ids).to_pylist() == texts

    @given(st.lists(st.integers(0, 400) | st.integers(0, 50_300), max_size=12))
    def test_decode_matches_library_for_arbitrary_ids(self, codec, ids):
        decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
        assert decoded.to_pylist() == [
            library(BYTE_BPE).decode(ids, skip_special_tokens=False)
        ]

    @pytest.mark.parametrize("trees_per_step", [1, 10**9])
    def test_batched_and_sequential_merges_match_library(
        self, codec, monkeypatch, trees_per_step
    ):
        monkeypatch.setattr(bpe, "_TREES_PER_STEP", trees_per_step)
        rng = Random(0)
        pieces = [
            "".join(rng.choices("aaeehnrt", k=rng.randint(1, 70))) for _ in range(400)
        ]
        pieces += ["a" * length for length in range(1, 40)]
        assert codec.merge_pieces(pa.array(pieces)).to_pylist() == [
            reference_token_ids(BYTE_BPE, piece) for piece in pieces
        ]

    def test_round_trips_edge_cases_and_overwrites_existing_columns(self, spark):
        docs_df = documents(spark, EDGE_CASE_TEXTS * 2).selectExpr(
            "*", "1 AS token_ids", "2 AS decoded"
        )
        path = resolve_tokenizer_path(BYTE_BPE)
        rows = sorted(
            records(bpe.bpe_decode(bpe.bpe_encode(docs_df, path), path)),
            key=lambda row: row["doc_id"],
        )
        assert [row["token_ids"] for row in rows] == [
            reference_token_ids(BYTE_BPE, text) for text in EDGE_CASE_TEXTS * 2
        ]
        assert [row["decoded"] for row in rows] == [
            text or "" for text in EDGE_CASE_TEXTS * 2
        ]

    def test_null_and_unknown_ids_are_skipped(self, spark):
        ids_df = create_df(
            spark, "token_ids array<int>", [(None,), ([64, None, -1, 10**6, 65],)]
        )
        assert [
            row["decoded"]
            for row in records(bpe.bpe_decode(ids_df, resolve_tokenizer_path(BYTE_BPE)))
        ] == ["", "ab"]

    def test_rejects_non_byte_level_vocabulary(self, spark):
        with pytest.raises(ValueError, match="byte-level"):
            bpe.bpe_encode(documents(spark, ["a"]), resolve_tokenizer_path(WORD_BPE))


class TestLibraryTokenizer:
    @pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
    def test_per_word_encoding_matches_full_text_encoding(self, spark, name):
        texts = [*EDGE_CASE_TEXTS, prose(Random(0), 3_000)]
        rows = records(
            with_token_ids(
                documents(spark, texts), resolve_tokenizer_path(name), end_id=7
            ).orderBy("doc_id")
        )
        assert [row["token_ids"] for row in rows] == [
            [*reference_token_ids(name, text), 7] for text in texts
        ]

    def test_ignores_truncation_setting_in_tokenizer_file(self, spark, tmp_path):
        definition = json.loads(
            Path(resolve_tokenizer_path(WORD_BPE)).read_text(encoding="utf-8")
        )
        definition["truncation"] = {
            "direction": "Right",
            "max_length": 2,
            "strategy": "LongestFirst",
            "stride": 0,
        }
        (tmp_path / "short.json").write_text(json.dumps(definition))
        (row,) = records(
            with_token_ids(
                documents(spark, ["one two three"]), str(tmp_path / "short.json")
            )
        )
        assert row["token_ids"] == reference_token_ids(WORD_BPE, "one two three")

    def test_word_cache_returns_correct_ids_after_eviction(self):
        def encode_as_lengths(words):
            return pa.array(
                [[len(word)] for word in words.to_pylist()], pa.list_(pa.int32())
            )

        cache = WordCache(encode_as_lengths, capacity=10)
        rng = Random(0)
        for _ in range(30):
            words = pa.array(["x" * length for length in rng.sample(range(1, 30), 8)])
            assert cache.ids_of(words) == encode_as_lengths(words)


class TestTokenFiles:
    @given(st.integers(1, 32), st.integers(0, 70))
    def test_bit_packing_round_trips_with_minimal_size(self, bits, count):
        ids = np.random.default_rng(count).integers(0, 2**bits, count)
        packed = pack_bits(ids, bits)
        assert len(packed) == -(-count * bits // 8)
        assert int.from_bytes(packed, "little") == sum(
            int(value) << bits * i for i, value in enumerate(ids)
        )
        assert unpack_bits(packed, bits, count).tolist() == ids.tolist()

    def test_bit_width_is_derived_from_vocabulary_size_and_enforced(self):
        assert [
            token_files.required_bit_width(size)
            for size in (1, 2, 3, 32_000, 2**15 + 1, 2**16)
        ] == [1, 1, 2, 15, 16, 16]
        with pytest.raises(ValueError, match="does not fit"):
            pack_bits(np.array([8]), 3)

    def test_reads_ranges_and_documents_across_block_boundaries(self, monkeypatch):
        monkeypatch.setattr(token_files, "BLOCK_IDS", 24)
        token_lists = [list(range(length)) for length in (0, 5, 100, 0, 24, 15)]
        batches = [
            (np.array([2 * i, 2 * i + 1]), pa.array(token_lists[2 * i : 2 * i + 2]))
            for i in range(3)
        ]
        stream = pa.BufferOutputStream()
        write_file(stream, batches, bits=7)
        content = stream.getvalue()
        flat_ids = sum(token_lists, [])
        token_file = TokenFile(pa.BufferReader(content))
        assert [
            token_file.document(doc_id).tolist() for doc_id in range(6)
        ] == token_lists
        for start, stop in ((0, 0), (23, 25), (24, 48), (7, 144), (144, 144)):
            assert token_file.read(start, stop).tolist() == flat_ids[start:stop]
        with pytest.raises(KeyError):
            token_file.document(6)
        with pytest.raises(ValueError, match="cut short"):
            TokenFile(pa.BufferReader(content[:-1]))

    def test_edge_case_rows_round_trip_in_order_across_files(self, spark, tmp_path):
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
        rows = [(7 * i - 20, text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
            (500, "b"),
            (500, "a"),
            (500, "a"),
        ]
        docs_df = create_df(
            session, "doc_id bigint, text string", [*reversed(rows), (None, "no place")]
        )
        docs_df = docs_df.selectExpr("*", "0 AS start")
        output_dir = str(tmp_path / "a b%")
        manifest = write_token_files(
            docs_df, output_dir, resolve_tokenizer_path(WORD_BPE), 2, file_ids=1
        )
        assert manifest.count() == len(list(Path(output_dir).glob("*.bin"))) > 8

        actual_rows = records(read_token_files(session, output_dir).orderBy("start"))
        start = 0
        for row, (doc_id, text) in zip(
            actual_rows,
            sorted(rows, key=lambda row: (row[0], row[1] or "")),
            strict=True,
        ):
            assert row == {
                "doc_id": doc_id,
                "start": start,
                "token_ids": [*reference_token_ids(WORD_BPE, text), 2],
            }
            start += len(row["token_ids"])
        with pytest.raises(FileExistsError):
            write_token_files(docs_df, output_dir, resolve_tokenizer_path(WORD_BPE))
