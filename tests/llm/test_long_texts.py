"""Tests that jobs process a 20 MB text without truncation. Expected results derive from its one repeated passage."""

from __future__ import annotations

import zlib
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import BYTE_BPE, WORD_BPE, junk, reference_token_ids, prose
from tests.llm.test_jaccard_join import reference_shingle_set
from tests.llm.test_sentence_pieces import library as piece_library
from tidemark.llm import jobs
from tidemark.sources.tables import read_table

REPEATS = 1_000
PASSAGE = " " + prose(Random(0), 4_000)[:20_000].strip()
ENDING = " and so it ends at last"
LONG_TEXT = PASSAGE * REPEATS + ENDING


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write documents and synthetic labels. Document 0 is the long text; 1 has its shingles except for the ending."""
    base_dir = tmp_path_factory.mktemp("long")
    random = Random(1)
    texts = [
        LONG_TEXT,
        PASSAGE * 2,
        *[(prose if doc_id % 2 else junk)(random, 80) for doc_id in range(2, 120)],
    ]
    ids = np.arange(len(texts))
    columns = {
        "doc_id": ids,
        "text": texts,
        "lang": ["en"] * len(ids),
        "source": ["web"] * len(ids),
    }
    pq.write_table(
        pa.table({**columns, "n_chars": [*map(len, texts)]}),
        base_dir / "documents.parquet",
    )
    labels = {"doc_id": ids[2:], "quality": ids[2:] % 2, "toxic": 1 - ids[2:] % 2}
    pq.write_table(pa.table(labels), base_dir / "labels.parquet")
    return str(base_dir)


def expected_long_text_ids(tokenizer_name, *end_ids):
    return np.array(
        reference_token_ids(tokenizer_name, PASSAGE) * REPEATS
        + reference_token_ids(tokenizer_name, ENDING)
        + [*end_ids],
        "<u4",
    )


def hash_token_ids(ids):
    return sha256(",".join(map(str, ids)).encode()).hexdigest()


def get_long_text_row(df):
    (row,) = df.filter("doc_id = 0").collect()
    return row


def test_token_files_contain_all_token_ids(spark, data_dir):
    row = get_long_text_row(jobs.token_file_index(spark, data_dir))
    ids = expected_long_text_ids(WORD_BPE, 2)
    assert (row["n_tokens"], row["ids_crc32"]) == (len(ids), zlib.crc32(ids))


def test_bpe_round_trip_is_lossless(spark, data_dir):
    row = get_long_text_row(jobs.bpe_round_trip(spark, data_dir))
    assert row["ids_sha256"] == hash_token_ids(
        expected_long_text_ids(BYTE_BPE).tolist()
    )
    assert row["decoded_sha256"] == sha256(LONG_TEXT.encode()).hexdigest()


def test_sentencepiece_round_trip_matches_reference(spark, data_dir):
    row = get_long_text_row(jobs.sentence_piece_round_trip(spark, data_dir))
    ids = piece_library().encode(LONG_TEXT)
    assert row["ids_sha256"] == hash_token_ids(ids)
    assert (
        row["decoded_sha256"]
        == sha256(piece_library().decode(ids).encode()).hexdigest()
    )


def test_packed_pieces_cover_full_text(spark, data_dir):
    ids = expected_long_text_ids(WORD_BPE, 1)
    offset = 0
    pieces = (
        jobs.packed_pieces(spark, data_dir)
        .filter("doc_id = 0")
        .select("start", "length", "ids_crc32")
    )
    for start, length, checksum in sorted(pieces.collect()):
        assert (start, checksum) == (offset, zlib.crc32(ids[start : start + length]))
        offset += length
    assert offset == len(ids)


def test_jaccard_join_includes_trailing_shingles(spark, data_dir):
    rows = {
        row["doc_id"]: row
        for row in jobs.near_duplicate_groups(spark, data_dir).collect()
    }
    assert rows[0]["n_shingles"] == len(reference_shingle_set(PASSAGE * 2 + ENDING, 3))
    assert rows[1]["component_id"] == 0


def test_quality_rules_count_all_words(spark, data_dir):
    row = get_long_text_row(jobs.quality_rule_verdicts(spark, data_dir))
    n_repeat_words = REPEATS * len(PASSAGE.split())
    assert (row["n_words"], row["n_repeat_words"], row["kept"]) == (
        n_repeat_words + len(ENDING.split()),
        n_repeat_words,
        False,
    )


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.toxicity_scores])
def test_classifiers_return_valid_probability(spark, data_dir, job):
    assert 0 <= get_long_text_row(job(spark, data_dir))["score"] <= 1


def test_conversation_round_trips_without_truncation(spark, data_dir):
    role_expr = "if(doc_id = 0, 'assistant', 'user') AS role"
    docs = read_table(spark, data_dir, "documents").filter("doc_id < 2")
    (row,) = jobs.chat_digests(
        docs.selectExpr("0L AS conv_id", "1 - doc_id AS turn", role_expr, "text")
    ).collect()
    assert (
        row["turns_sha256"]
        == sha256(f"user\n{PASSAGE * 2}\nassistant\n{LONG_TEXT}\n".encode()).hexdigest()
    )
    assert (row["loss_chars"], row["loss_sha256"]) == (
        len(LONG_TEXT),
        sha256(LONG_TEXT.encode()).hexdigest(),
    )


def test_pipeline_drops_repetitive_text_and_packs_prose(spark, data_dir):
    packed_ids = {
        row["doc_id"]
        for row in corpus_pipeline.run(spark, data_dir).select("doc_id").collect()
    }
    assert packed_ids == set(range(3, 120, 2))


def test_deduplication_preserves_long_text(spark, data_dir):
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    digests = deduplicated_df.filter("doc_id < 2").selectExpr(
        "doc_id", "sha2(text, 256)"
    )
    assert dict(digests.collect()) == {0: sha256(LONG_TEXT.encode()).hexdigest()}
