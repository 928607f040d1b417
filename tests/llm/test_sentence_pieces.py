"""Tests that encoding deduplicated chunks matches the sentencepiece library on full texts. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, sha2, size
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import to_multiset, create_df, physical_plan
from tidemark.llm import sentence_pieces
from tidemark.llm.jobs import SENTENCEPIECE_MODEL
from tidemark.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tidemark.llm.tokenizer import resolve_tokenizer_path

SPECIAL_SYMBOL_TEXTS = [
    "▁",
    "a▁b ▁ c▁",
    " " * 37 + "x" + " " * 17,
    "<s> </s><unk> <0x41>",
    "� \r\r;\r",
    "日本語" * 30_000,
]


@cache
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )


@cache
def model():
    return PieceModel(Path(resolve_tokenizer_path(SENTENCEPIECE_MODEL)).read_bytes())


@given(
    st.text(
        st.sampled_from("  ▁\n\rthe.é🚀") | st.characters(codec="utf-8"),
        min_size=1,
        max_size=60,
    )
)
def test_concatenated_chunk_ids_match_full_text_encoding(text):
    chunk_ids = model().segment(model().chunks(pa.array([text])).values).to_pylist()
    assert [token_id for ids in chunk_ids for token_id in ids[:-1]] == library().encode(
        text
    )


@pytest.mark.parametrize("block_bytes", [40_000, sentence_pieces.BLOCK_BYTES])
def test_encode_and_decode_match_library(spark, block_bytes):
    session = spark.newSession()
    rng = Random(0)
    path = resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [
        *enumerate(
            EDGE_CASE_TEXTS
            + SPECIAL_SYMBOL_TEXTS
            + [prose(rng, 200) for _ in range(100)]
        ),
        (4, "a"),
        (None, "no id"),
    ]
    encoded_df = encode_pieces(
        create_df(session, "doc_id bigint, text string", rows),
        path,
        block_bytes=block_bytes,
    )
    expected_ids = [(doc_id, library().encode(text or "")) for doc_id, text in rows]
    assert to_multiset(decode_pieces(encoded_df, path)) == to_multiset(
        (*row, library().decode(row[1]) or "") for row in expected_ids
    )


def test_each_distinct_chunk_is_segmented_once_across_blocks(monkeypatch):
    segment_counts = Counter()
    original_segment = model().segment
    rng = Random(1)
    monkeypatch.setattr(
        model(),
        "segment",
        lambda chunks: segment_counts.update(chunks.to_pylist())
        or original_segment(chunks),
    )
    texts = [prose(rng, 500) for _ in range(6)]
    blocks = [
        sentence_pieces._build_block(
            [pa.record_batch({"kept": [0], "text": [text]})], model(), 3
        )
        for text in texts
    ]
    requests = [request for block in blocks for request in block["requests"][0].as_py()]
    for shard in range(3):
        shard_requests = (
            pa.RecordBatch.from_pylist([request])
            for request in requests
            if request["shard"] == shard
        )
        assert len(
            list(sentence_pieces._serve_shard_requests(shard_requests, model()))
        ) == len(texts)
    assert segment_counts == Counter(
        set(model().chunks(pa.array(texts)).values.to_pylist())
    )


def test_only_requests_and_responses_are_shuffled(spark):
    plan = physical_plan(
        encode_pieces(
            documents(spark, ["a b", "c"]), resolve_tokenizer_path(SENTENCEPIECE_MODEL)
        )
    )
    shuffles = [node for node in plan.split("\n\n") if ") Exchange\n" in node]
    assert len(shuffles) == 2 and not any("codes" in node for node in shuffles)


def test_falls_back_to_full_texts_when_pieces_span_words(spark, tmp_path):
    piece = "▁of▁the".encode()
    model_path = tmp_path / "spanning.model"
    model_path.write_bytes(
        library().serialized_model_proto()
        + bytes([10, len(piece) + 2, 10, len(piece)])
        + piece
    )
    expected = SentencePieceProcessor(model_file=str(model_path)).encode(
        "one of the few"
    )
    assert library().get_piece_size() in expected
    assert to_multiset(
        encode_pieces(documents(spark, ["one of the few"]), str(model_path))
    ) == to_multiset([(0, expected)])


def test_very_long_text_is_encoded_without_truncation(spark):
    line = "of the long road to nowhere\nand back"
    path = resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    docs_df = documents(spark, [" ".join([line] * 540_000)]).select(
        "text", sha2("text", 256).alias("digest")
    )
    decoded_df = decode_pieces(encode_pieces(docs_df, path, keep=["digest"]), path)
    result_df = decoded_df.select(
        size("token_ids"), sha2("decoded", 256) == col("digest")
    )
    assert to_multiset(result_df) == to_multiset(
        [(540_000 * len(library().encode(line)), True)]
    )


def test_passthrough_columns_support_any_name_and_type(spark):
    schema = "`a.b` string, block struct<`x y` int>, text array<int>, token_ids string"
    docs_df = create_df(spark, schema, [("hi", {"x y": 1}, None, "replaced")])
    encoded_df = encode_pieces(
        docs_df,
        resolve_tokenizer_path(SENTENCEPIECE_MODEL),
        text="a.b",
        keep=docs_df.columns,
    )
    assert encoded_df.columns == docs_df.columns
    assert to_multiset(encoded_df) == to_multiset(
        [("hi", (1,), None, library().encode("hi"))]
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_null_input_produces_no_ids(spark, texts):
    encoded_df = encode_pieces(
        documents(spark, texts), resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    assert to_multiset(encoded_df) == to_multiset(
        (doc_id, []) for doc_id in range(len(texts))
    )


def test_decodes_special_invalid_and_null_ids(spark):
    # The malformed byte sequence and the out-of-vocabulary ids are synthetic.
    edge_case_ids = [[1, 264, 2], [243, 162, 264], [0, 264], [28_705, 28_705, 264]]
    ids_df = create_df(
        spark,
        "token_ids array<bigint>",
        [(ids,) for ids in [*edge_case_ids, None, [], [None, -1, 2**40]]],
    )
    expected = [*library().decode(edge_case_ids), "", "", library().decode([0, 0, 0])]
    assert to_multiset(
        decode_pieces(ids_df, resolve_tokenizer_path(SENTENCEPIECE_MODEL)).select(
            "decoded"
        )
    ) == to_multiset(zip(expected, strict=True))
