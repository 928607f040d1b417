"""Prebuilt jobs over a data directory. Each applies one operator to a full table and summarizes its output."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby, islice, starmap
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    floor,
    inline,
    lit,
    octet_length,
    replace,
    sha2,
    size,
    substring,
    transform,
    when,
)

from tidemark.llm.bpe import bpe_decode, bpe_encode
from tidemark.llm.chat import format_conversations, decode_conversations
from tidemark.llm.jaccard_join import JaccardJoin
from tidemark.llm.labels import is_held_out
from tidemark.llm.lexical_search import Bm25Params, rank_documents
from tidemark.llm.merkle import build_manifest, hash_concatenated, flatten_proof
from tidemark.llm.packing import SequenceLimits, pack_documents, pack_examples
from tidemark.llm.pivot_search import build_index, search
from tidemark.llm.quality_classifier import fit_quality_model, score_quality
from tidemark.llm.quality_rules import BASE_COUNTS, apply_rules, calibrate_rules
from tidemark.llm.runtime import repartition_and_sort, map_batches
from tidemark.llm.sentence_pieces import encode_pieces
from tidemark.llm.shingles import SimilarityConfig
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.tokenizer import resolve_tokenizer_path
from tidemark.llm.toxicity import fit_toxicity_model, score_toxicity
from tidemark.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls_with_weak_labels
from tidemark.sources.tables import read_table
from tidemark.workspace import generate_temp_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7
# Capping segments keeps the attention mask simple; capping loss tokens balances sequence weights in a training step.
CHAT_LIMITS = SequenceLimits(tokens=4_096, segments=4, loss_tokens=3_200)

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

_ID_BYTES = 4
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGESTS_PER_BATCH = 1_000


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_stride: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the top ``k`` neighbors of every ``query_stride``-th embedding by integer-quantized inner product."""

    def quantize(component: Column) -> Column:
        scaled = scale * component.cast("double")
        # Larger doubles are already integral and may overflow the integer type that floor returns.
        return when(F.abs(scaled) < 2**53, floor(scaled).cast("double")).otherwise(
            scaled
        )

    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", transform("embedding", quantize)
    )
    queries = vectors.filter(col("vec_id") % query_stride == 0)
    return search(
        build_index(vectors), queries, k, skip_own_id=True, whole_numbers=True
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output_path: str | None = None, eos_id: int = 2
) -> DataFrame:
    """Write all documents to bit-packed token files, read them back, and return each document's offset and checksum."""
    output_path = output_path or generate_temp_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        eos_id,
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    tokens_df = read_token_files(spark, output_path, with_bytes=True)
    return tokens_df.select(
        "doc_id", "start", n_tokens, crc32("token_bytes").alias("ids_crc32")
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    shingle_size: int = 3,
    threshold_percent: int = 90,
) -> DataFrame:
    """Group near-duplicate documents into connected components by the Jaccard similarity of their shingle sets."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_size, threshold_percent),
    ).groups()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on two thirds of the labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, training_labels(spark, data_dir))
    return _apply_threshold(score_quality(docs, model), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier on two thirds of the labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, training_labels(spark, data_dir))
    return _apply_threshold(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning digests of the token ids and decoded text."""
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER)
    encoded = bpe_encode(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id", "token_ids"
    )
    return _round_trip_digests(bpe_decode(encoded, tokenizer))


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with SentencePiece, returning digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return _round_trip_digests(
        encode_pieces(
            docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL), with_decoded=True
        )
    )


def benchmark_matches(
    spark: SparkSession, data_dir: str, k: int = 20, b_percent: int = 25
) -> DataFrame:
    """Rank documents against each benchmark item with BM25 to detect possible benchmark contamination."""
    docs = read_table(spark, data_dir, "documents")
    items = read_table(spark, data_dir, "benchmark")
    return rank_documents(docs, items, k, Bm25Params(b_percent=b_percent))


def manifest_audit(
    docs: DataFrame, replica_df: DataFrame, fanout: int = 3
) -> DataFrame:
    """Build the Merkle manifest of ``docs`` and verify ``replica_df`` against it row by row."""
    audit_df = build_manifest(docs, fanout).verify(replica_df)
    return audit_df.withColumn(
        "proof", hash_concatenated(flatten_proof(col("proof")))
    ).withColumnRenamed("proof", "proof_sha256")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the quality rules per language on the labels and apply them to every document."""
    docs = read_table(spark, data_dir, "documents")
    results_df = apply_rules(
        docs, calibrate_rules(docs, read_table(spark, data_dir, "labels"))
    )
    return results_df.select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "broken_rules"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using the longest matching rule, falling back to the language models.

    The pages are unlabelled, so the models are trained on the rule verdicts for other hosts as weak labels.
    """
    classified = classify_urls_with_weak_labels(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, decode them from their token ids and loss masks, and return digests for each.

    Hashing is order-dependent, so all parts of a conversation are streamed sequentially through one task.
    """
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER)
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    formatted = (
        format_conversations(turns, tokenizer)
        .withColumn("formatted_chars", F.length("text"))
        .drop("text")
    )
    parts = decode_conversations(formatted, tokenizer).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        array_join(lines, "").alias("transcript"),
        "loss_text",
        "formatted_chars",
    )
    return map_batches(
        repartition_and_sort(parts, "conv_id", "part"),
        _digest_conversations,
        _DIGEST_SCHEMA,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each segment's position and checksum."""
    return pack_into_pieces(read_table(spark, data_dir, "documents")).drop("token_ids")


def packed_conversations(
    spark: SparkSession, data_dir: str, limits: SequenceLimits = CHAT_LIMITS
) -> DataFrame:
    """Format all conversations and pack them with their loss masks, within the token, segment and loss-token limits."""
    formatted = format_conversations(
        read_table(spark, data_dir, "conversations"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    return pack_examples(formatted, limits, example_id="conv_id", loss_mask="loss_mask")


def pack_into_pieces(docs: DataFrame, eos_id: int = 1) -> DataFrame:
    """Pack documents into sequences and return one row per segment, with its checksum and ``token_ids``."""
    sequences = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), eos_id, with_bytes=True
    )
    offset = col("offset").cast("int")
    length = col("length").cast("int")
    return sequences.select("*", inline("segments")).select(
        col("example_id").alias("doc_id"),
        "start",
        "length",
        crc32(
            substring("token_bytes", _ID_BYTES * offset + 1, _ID_BYTES * length)
        ).alias("ids_crc32"),
        col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        F.slice("token_ids", offset + 1, length).alias("token_ids"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _round_trip_digests(decoded: DataFrame) -> DataFrame:
    # Cast the whole array to a string ("[1, 2]"): one string object per id would exhaust the heap on long texts.
    serialized_ids = replace(col("token_ids").cast("string"), lit(" "), lit(""))
    return decoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(substring(serialized_ids, 2, octet_length(serialized_ids) - 2), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _apply_threshold(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_digest(conv_id: int | None, parts: Iterator[dict]) -> dict:
        transcript_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            transcript_hash.update(part["transcript"].encode())
            loss_hash.update(part["loss_text"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["loss_text"])
            formatted_chars += part["formatted_chars"]
        return {
            "conv_id": conv_id,
            "n_turns": n_turns,
            "turns_sha256": transcript_hash.hexdigest(),
            "loss_chars": loss_chars,
            "loss_sha256": loss_hash.hexdigest(),
            "formatted_chars": formatted_chars,
        }

    parts = chain.from_iterable(batch.to_pylist() for batch in batches)
    digests = starmap(compute_digest, groupby(parts, itemgetter("conv_id")))
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        batch = pa.RecordBatch.from_pylist(rows)
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))
