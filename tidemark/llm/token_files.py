"""Bit-packed token id files with random access for training.

A dataset is a directory of token files, sorted by ascending document id, plus a Parquet ``manifest`` that
lists each file with the offset of its first token. The dataset is complete once the manifest is written.
Each file has the following layout, with all numbers little-endian:

    blocks          ``BLOCK_IDS`` ids each, ``bits`` bits per id, least significant bit first
    block offsets   int64 per block, plus the end offset
    document ids    int64 per document
    document starts int64 per document, in tokens from the start of the file, plus the end offset
    trailer         see ``_TRAILER``
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import chain, count
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidemark.llm import arrays
from tidemark.llm.runtime import map_batches, sanitize_text
from tidemark.llm.tokenizer import LibraryTokenizer
from tidemark.operators.columns import exact_column
from tidemark.sources import filesystem
from tidemark.workspace import materialize, write_table

BLOCK_IDS = 65_536
IDS_PER_FILE = 2**27

_MAGIC = b"TOKENS01"
# Bits per id, ids per block, number of ids, number of documents, magic bytes.
_TRAILER = struct.Struct("<IIqq8s")
_IDS_PER_READ = 2**20
# Eight ids are byte-aligned at any bit width, so ids are processed as eight strided lanes.
_LANES = 8

DocumentBatch = tuple[np.ndarray, pa.ListArray]


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int | None = None,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    file_ids: int = IDS_PER_FILE,
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and write a new dataset. Return its manifest.

    Null text is treated as empty. Rows with a null id can't be ordered and are dropped; rows with duplicate
    ids are all written, ordered by text. Empty input produces an empty manifest. A task rolls over to a
    new file once it has written ``file_ids`` token ids. Files are written to a temporary path and renamed
    when complete, so a retried task simply overwrites them.
    """
    spark = docs_df.sparkSession
    if filesystem.children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.create_folder(spark, folder)
    folder_uri = filesystem.qualify_path(spark, folder)
    tokenizer = LibraryTokenizer(spark, tokenizer_file)
    bits = required_bit_width(max(tokenizer.vocabulary_size(), (end_id or 0) + 1))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)
        encoded = (
            (batch["doc_id"].to_numpy(), tokenizer.encode(batch["text"], end_id))
            for batch in batches
        )
        for file_index, first_batch in zip(count(), encoded):
            file_name = (
                f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}.bin"
            )
            temp_path = f"{root}/.{file_name}.{uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                file_stats = write_file(
                    stream, chain([first_batch], encoded), bits, file_ids
                )
            fs.move(temp_path, f"{root}/{file_name}")
            yield pa.RecordBatch.from_pylist([{"file": file_name, **file_stats}])

    texts_df = docs_df.select(
        exact_column(doc_id).cast("long").alias("doc_id"),
        sanitize_text(text).alias("text"),
    )
    sorted_df = (
        texts_df.dropna()
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    schema = "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
    files_df = materialize(
        map_batches(sorted_df, write_partition, schema), "token-files"
    )
    # An unpartitioned window is fine here because there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    return write_table(files_df.withColumn("start", start), f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, with_bytes: bool = False
) -> DataFrame:
    """Read the ``doc_id``, ``start`` (token offset in the dataset) and ``token_ids`` of every document.

    ``with_bytes`` adds ``token_bytes``, the same ids serialized as little-endian unsigned 32-bit integers.
    """
    folder_uri = filesystem.qualify_path(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as source:
                for doc_batch in TokenFile(source).documents(entry["start"]):
                    yield (
                        doc_batch.append_column(
                            "token_bytes",
                            arrays.token_ids_to_bytes(doc_batch["token_ids"]),
                        )
                        if with_bytes
                        else doc_batch
                    )

    manifest_df = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    file_per_task_df = manifest_df.repartitionByRange(
        max(1, manifest_df.count()), "file"
    )
    schema = "doc_id long, start long, token_ids array<int>" + (
        ", token_bytes binary" if with_bytes else ""
    )
    return map_batches(file_per_task_df, read_files, schema)


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that fits every token id."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack the ids using ``bits`` bits each, up to 32."""
    if len(ids) and (ids.min() < 0 or int(ids.max()) >> bits):
        raise ValueError(f"an id does not fit {bits} bits")
    lanes = np.pad(ids, (0, -len(ids) % _LANES)).astype(np.uint64).reshape(-1, _LANES)
    packed = np.zeros((len(lanes), bits), np.uint8)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        shifted = lanes[:, lane] << np.uint64(shift)
        for byte_index in range(-(-(shift + bits) // 8)):
            packed[:, byte_offset + byte_index] |= (
                shifted >> np.uint64(8 * byte_index)
            ).astype(np.uint8)
    return packed.tobytes()[: -(-len(ids) * bits // 8)]


def unpack_bits(packed: bytes, bits: int, n_ids: int) -> np.ndarray:
    """Unpack the first ``n_ids`` ids from the output of ``pack_bits``."""
    n_groups = -(-n_ids // _LANES)
    padded = packed.ljust((n_groups + 1) * bits + 8, b"\0")
    ids = np.empty((n_groups, _LANES), np.uint32)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        words = np.ndarray(n_groups, "<u8", padded, byte_offset, (bits,))
        ids[:, lane] = (words >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return ids.ravel()[:n_ids]


def write_file(
    stream: pa.NativeFile,
    batches: Iterable[DocumentBatch],
    bits: int,
    file_ids: int = IDS_PER_FILE,
) -> dict:
    """Write batches of document ids and token ids until the file is full, and return its statistics for the manifest."""
    doc_ids = []
    lengths = []
    block_sizes = []
    pending_ids = np.empty(0, np.int32)
    n_ids = 0

    def write_blocks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), BLOCK_IDS):
            block_sizes.append(
                stream.write(pack_bits(ids[start : start + BLOCK_IDS], bits))
            )

    for batch_doc_ids, token_ids in batches:
        values, offsets = arrays.flatten(token_ids)
        doc_ids.append(batch_doc_ids.copy())
        lengths.append(np.diff(offsets))
        pending_ids = np.concatenate([pending_ids, values])
        n_ids = n_ids + len(values)
        full_blocks, pending_ids = np.split(
            pending_ids, [len(pending_ids) - len(pending_ids) % BLOCK_IDS]
        )
        write_blocks(full_blocks)
        if n_ids >= file_ids:
            break
    write_blocks(pending_ids)

    all_doc_ids = np.concatenate(doc_ids)
    for index_table in (
        arrays.lengths_to_offsets(block_sizes),
        all_doc_ids,
        arrays.lengths_to_offsets(np.concatenate(lengths)),
    ):
        stream.write(index_table.astype("<i8").tobytes())
    stream.write(_TRAILER.pack(bits, BLOCK_IDS, n_ids, len(all_doc_ids), _MAGIC))
    first_doc_id, last_doc_id = all_doc_ids[[0, -1]].tolist()
    return {
        "first_doc_id": first_doc_id,
        "last_doc_id": last_doc_id,
        "n_documents": len(all_doc_ids),
        "n_tokens": n_ids,
    }


class TokenFile:
    """Random-access reader for one file. Opening loads only the index tables; reads load only the blocks they need."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        trailer_offset = source.size() - _TRAILER.size
        trailer = source.read_at(_TRAILER.size, max(0, trailer_offset))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("not a token file, or one that is cut short")
        self.bits, self._block_ids, self.n_tokens, n_documents, _ = _TRAILER.unpack(
            trailer
        )
        table_offsets = arrays.lengths_to_offsets(
            [-(-self.n_tokens // self._block_ids) + 1, n_documents, n_documents + 1]
        )
        index_tables = np.frombuffer(
            source.read_at(
                8 * table_offsets[-1], trailer_offset - 8 * table_offsets[-1]
            ),
            "<i8",
        )
        self._block_offsets, self.doc_ids, self._starts = np.split(
            index_tables, table_offsets[1:-1]
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids from position ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"{start}:{stop} is not within the file's {self.n_tokens} ids"
            )
        start_block = start // self._block_ids
        end_block = -(-stop // self._block_ids)
        start_byte, end_byte = self._block_offsets[[start_block, end_block]]
        n_skipped = start_block * self._block_ids
        return unpack_bits(
            self._source.read_at(end_byte - start_byte, start_byte),
            self.bits,
            stop - n_skipped,
        )[start - n_skipped :]

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of the first document with the given ``doc_id``."""
        index = np.searchsorted(self.doc_ids, doc_id)
        if index == len(self.doc_ids) or self.doc_ids[index] != doc_id:
            raise KeyError(doc_id)
        return self.read(*self._starts[index : index + 2])

    def documents(self, file_start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches of bounded token count, adding ``file_start`` to their start offsets."""
        batch_starts = np.unique(self._starts[:-1] // _IDS_PER_READ, return_index=True)[
            1
        ]
        for start_doc, end_doc in zip(
            batch_starts, [*batch_starts[1:], len(self.doc_ids)], strict=True
        ):
            offsets = self._starts[start_doc : end_doc + 1]
            token_ids = arrays.to_lists(
                self.read(offsets[0], offsets[-1]).view(np.int32), offsets - offsets[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[start_doc:end_doc],
                    "start": file_start + offsets[:-1],
                    "token_ids": token_ids,
                }
            )
