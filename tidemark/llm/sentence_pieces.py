"""SentencePiece encoding and decoding. Encoding uses a sharded lookup table of the corpus's distinct chunks.

A *chunk* is a run of whitespace markers plus the following word. If no piece in the model has a marker after a
non-marker character, no piece can span two chunks, and a text's token ids are the concatenation of its chunks'
ids. Encoding has three steps:

1. Each task groups its texts into blocks and dictionary-encodes them: distinct chunks, plus a code per position.
2. The chunks of all blocks are hash-partitioned into the table's shards, where each is tokenized once.
3. The token ids are joined back to the blocks and assembled by position.

A frequent word is therefore shuffled once per block rather than once per occurrence. The position codes are not
shuffled: they are stored in a bucketed table, which the token ids are joined to.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    inline,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)
from sentencepiece import SentencePieceProcessor

from tidemark.llm import arrays
from tidemark.llm.runtime import (
    make_arrow_udf,
    map_batches,
    release_memory,
    sanitize_text,
    worker_state,
)
from tidemark.llm.tokenizer import WordCache
from tidemark.operators.columns import exact_column
from tidemark.workspace import MAX_BUCKETS, materialize_bucketed

BLOCK_BYTES = 2**25

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Delimits the chunks in a request. This byte never occurs in valid UTF-8.
_CHUNK_END = b"\xff"
# Appended to a model file to override its normalizer: no character map, no dummy prefix, no whitespace trimming.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# Per-row overhead added to the text size, which limits the number of short texts in a block.
_ROW_BYTES = 16
_CHUNKS_PER_CALL = 20_000
_POSITIONS_PER_BATCH = 2**18
_BLOCK_SCHEMA = "sizes array<long>, codes binary, shards binary, requests array<struct<shard int, chunks binary>>"


class PieceModel:
    """A SentencePiece model that exposes normalization, segmentation and decoding as separate steps."""

    def __init__(self, model_proto: bytes):
        self._whole = SentencePieceProcessor(model_proto=model_proto, num_threads=1)
        self._bare = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALIZATION, num_threads=1
        )
        self.size = self._whole.get_piece_size()
        pieces = self._whole.id_to_piece(list(range(self.size)))
        self.keeps_words_apart = not any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        )
        # The dtype must also fit ``size``, the sentinel id that terminates each chunk in a reply.
        self.id_type = np.min_scalar_type(self.size).newbyteorder("<")

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split normalized texts into chunks, with spaces as markers. If pieces can span words, each text is one chunk."""
        normalized = [
            self._whole.normalize(text).replace(_SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = arrays.utf8_bytes(pa.array(normalized, pa.string()))
        is_start = np.zeros(len(data) + 1, bool)
        if self.keeps_words_apart:
            is_marker = data == ord(" ")
            is_start[1:-1] = is_marker[1:] > is_marker[:-1]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        return arrays.to_lists(
            arrays.to_binary_array(data, starts), np.searchsorted(starts, offsets)
        )

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Return each chunk's token ids, terminated by the sentinel id ``size``."""

        def encode_slice(start: int) -> pa.ListArray:
            ids = self._bare.encode(
                chunks[start : start + _CHUNKS_PER_CALL].cast(pa.string()).to_pylist()
            )
            values = np.fromiter(chain.from_iterable(ids), np.int32)
            offsets = arrays.lengths_to_offsets([*map(len, ids)])
            return arrays.to_lists(
                np.insert(values, offsets[1:], self.size),
                offsets + np.arange(len(offsets)),
            )

        return pa.concat_arrays(
            [*map(encode_slice, range(0, len(chunks), _CHUNKS_PER_CALL))]
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        values = token_ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (values >= 0) & (values < self.size), values, self._whole.unk_id()
        )
        offsets = arrays.lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        texts = [
            self._whole.decode(valid_ids[start:end].tolist()) or ""
            for start, end in pairwise(offsets)
        ]
        return pa.array(texts, pa.string())


class SharedPieceModel:
    """A model file that is read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._definition = spark.sparkContext.broadcast(Path(path).read_bytes())

    def get(self) -> PieceModel:
        """Return this process's cached model, loading it if needed."""
        return worker_state(PieceModel, self._definition.value)


def encode_pieces(
    docs_df: DataFrame,
    model_file: str,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    with_decoded: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns and ``token_ids``, the SentencePiece encoding of the full text without BOS or EOS.

    Returns one row per input row, including duplicates; empty input gives empty output. Null text is treated as empty
    and has no ids, and invalid UTF-8 is replaced with U+FFFD. The ``keep`` columns may have any name and value, but
    one that shares its name with an added column is replaced.
    Texts are never split, so a task needs memory of about ten times the larger of ``block_bytes`` and its longest text.
    ``with_decoded`` adds the same column as ``decode_pieces``, without a second Python worker per task.
    """
    spark = docs_df.sparkSession
    model = SharedPieceModel(docs_df.sparkSession, model_file)
    added_columns = {"token_ids": "array<int>"} | (
        {"decoded": "string"} if with_decoded else {}
    )
    keep = [name for name in keep if name.lower() not in added_columns]
    if not keep:
        raise ValueError("keep at least one column, to tell the results apart")
    passthrough = struct(
        *[
            exact_column(name).alias(f"column_{index}")
            for index, name in enumerate(keep)
        ]
    )
    texts_df = docs_df.select(
        passthrough.alias("kept"), sanitize_text(text).alias("text")
    )
    passthrough_type = f"struct<{texts_df.schema[0].dataType.toNullable().toDDL()}>"
    total_bytes = texts_df.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    # With one shard per block, each shard receives about as many chunks as a block contains.
    n_shards = max(
        spark.sparkContext.defaultParallelism, -(-total_bytes // block_bytes)
    )
    n_buckets = min(n_shards, MAX_BUCKETS)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            yield _build_block(
                _take_batches(block_bytes, chain([first_batch], batches)),
                model.get(),
                n_shards,
            )
            release_memory()

    blocks_df = map_batches(
        texts_df, build_blocks, f"kept array<{passthrough_type}>, {_BLOCK_SCHEMA}"
    )
    blocks_df = materialize_bucketed(
        blocks_df.withColumn("block", monotonically_increasing_id()), "block", n_buckets
    )

    requests_df = blocks_df.select("block", inline("requests")).repartitionById(
        n_shards, "shard"
    )
    replies_df = map_batches(
        requests_df,
        lambda batches: _serve_shard_requests(batches, model.get()),
        "block long, shard int, ids binary",
    )
    ids_by_shard = sort_array(collect_list(struct("shard", "ids")))["ids"]
    block_replies_df = (
        replies_df.repartition(n_buckets, "block")
        .groupBy("block")
        .agg(ids_by_shard.alias("replies"))
    )
    joined_df = blocks_df.drop("requests").join(
        block_replies_df.hint("merge"), "block", "left"
    )

    def assemble_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _assemble_token_ids(batches, model.get()):
            yield (
                batch.append_column("decoded", model.get().decode(batch["token_ids"]))
                if with_decoded
                else batch
            )

    schema = ", ".join(
        map(" ".join, {"kept": passthrough_type, **added_columns}.items())
    )
    return (
        map_batches(joined_df, assemble_rows, schema)
        .select("kept.*", *added_columns)
        .toDF(*keep, *added_columns)
    )


def decode_pieces(
    df: DataFrame, model_file: str, token_ids: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text that SentencePiece decodes from the token ids.

    A null list is treated as empty. Null and out-of-vocabulary ids decode as the unknown piece.
    """
    model = SharedPieceModel(df.sparkSession, model_file)
    decode_udf = make_arrow_udf(
        df.sparkSession, lambda ids: model.get().decode(ids), "string"
    )
    return df.withColumn("decoded", decode_udf(exact_column(token_ids)))


def _take_batches(
    byte_budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches until their total size reaches ``byte_budget``."""
    for batch in batches:
        yield batch
        byte_budget -= batch.get_total_buffer_size() + _ROW_BYTES * len(batch)
        if byte_budget <= 0:
            return


def _build_block(
    batches: Iterable[pa.RecordBatch], model: PieceModel, n_shards: int
) -> pa.RecordBatch:
    """Build one block row: a chunk count per text, code per position, shard per distinct chunk and request per shard."""
    passthrough, chunks = zip(
        *[(batch["kept"], model.chunks(batch["text"])) for batch in batches],
        strict=True,
    )
    sizes = np.concatenate(
        [batch_chunks.value_lengths() for batch_chunks in chunks]
    ).astype(np.int64)
    encoded = (
        pa.chunked_array([batch_chunks.values for batch_chunks in chunks])
        .dictionary_encode()
        .combine_chunks()
    )
    shards = (arrays.hash_strings(encoded.dictionary) % np.uint64(n_shards)).astype(
        np.int32
    )
    distinct_shards, counts = np.unique(shards, return_counts=True)
    chunks_by_shard = arrays.to_lists(
        encoded.dictionary.take(np.argsort(shards, kind="stable")),
        arrays.lengths_to_offsets(counts),
    )
    requests = pa.record_batch(
        {
            "shard": distinct_shards,
            "chunks": pc.binary_join(chunks_by_shard, _CHUNK_END),
        }
    ).to_struct_array()
    columns = {
        "kept": arrays.to_lists(pa.concat_arrays(passthrough), [0, len(sizes)]),
        "sizes": arrays.to_lists(sizes, [0, len(sizes)]),
        "codes": [_to_byte_planes(encoded.indices.to_numpy())],
        "shards": [_to_byte_planes(shards)],
        "requests": arrays.to_lists(requests, [0, len(requests)]),
    }
    return pa.record_batch(columns)


def _serve_shard_requests(
    requests: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    """Tokenize a shard's requested chunks through a cache that is populated lazily and lasts for one task."""
    chunk_cache = WordCache(model.segment)
    for batch in requests:
        chunks = pc.split_pattern(batch["chunks"], _CHUNK_END)
        encoded = chunks.flatten().dictionary_encode()
        ids, offsets = arrays.flatten(
            chunk_cache.ids_of(encoded.dictionary).take(encoded.indices)
        )
        replies = arrays.to_binary_array(
            ids.astype(model.id_type), offsets[chunks.offsets.to_numpy()]
        )
        yield batch.drop_columns("chunks").append_column("ids", replies)


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    for block in chain.from_iterable(batch.to_struct_array() for batch in batches):
        reply_ids = np.frombuffer(
            b"".join(block["replies"].as_py() or []), model.id_type
        )
        chunk_ends = np.flatnonzero(reply_ids == model.size)
        ids_by_shard = arrays.to_lists(
            np.delete(reply_ids, chunk_ends).astype(np.int32),
            np.r_[0, chunk_ends - np.arange(len(chunk_ends))],
        )
        ids_by_code = ids_by_shard.take(
            np.argsort(
                np.argsort(
                    _from_byte_planes(block["shards"].as_buffer()), kind="stable"
                )
            )
        )
        codes = _from_byte_planes(block["codes"].as_buffer())
        offsets = arrays.lengths_to_offsets(block["sizes"].values.to_numpy())
        for start, end in pairwise(
            arrays.chunk_boundaries(offsets, _POSITIONS_PER_BATCH)
        ):
            ids = ids_by_code.take(codes[offsets[start] : offsets[end]])
            token_ids = arrays.concat_list_groups(
                ids, offsets[start : end + 1] - offsets[start]
            )
            yield pa.record_batch(
                {"kept": block["kept"].values[start:end], "token_ids": token_ids}
            )


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Split int32 values into byte planes, least significant first, so that small values compress well."""
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: pa.Buffer) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.ravel().view("<i4")
