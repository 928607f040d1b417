"""Pack examples into training sequences using vector bin packing.

Each sequence has three limits: tokens, segments and tokens that contribute to the loss. Sequences are filled
with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for vector bin packing",
2011): pick the piece whose demand vector has the largest weighted dot product with the remaining capacity.
Pieces are hash-partitioned into pools of a few thousand, which are packed independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    element_at,
    floor,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tidemark.llm import arrays
from tidemark.llm.runtime import (
    repartition_and_sort,
    map_batches,
    iter_key_groups,
    sanitize_text,
)
from tidemark.llm.tokenizer import with_token_ids
from tidemark.operators.columns import exact_column
from tidemark.workspace import materialize

POOL_PIECES = 2_048
PARTITION_TOKENS = 2**26

_BYTES_PER_TOKEN = 3
_SEQUENCES_PER_BATCH = 256
_SEGMENTS_SCHEMA = "segments array<struct<example_id long, start long, length long, offset long, example_tokens long>>"


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2_048
    segments: int = 64
    loss_tokens: int = 2_048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    *,
    example_id: str = "example_id",
    token_ids: str = "token_ids",
    loss_mask: str | None = None,
    expected_pieces: int | None = None,
    with_bytes: bool = False,
) -> DataFrame:
    """Pack examples into sequences with columns ``sequence_id``, ``segments``, ``token_ids`` and ``loss_mask``.

    An example is split only if it does not fit in one sequence, and then into the longest pieces that do.
    Each segment records its ``example_id``, its ``start`` in the example, its ``length``, its ``offset`` in
    the sequence and the example's total length, ``example_tokens``. Sequences are not padded. The result is
    independent of the input partitioning, and empty input produces no sequences.

    Without ``loss_mask``, every token contributes to the loss and no mask column is returned. Where a mask is
    null or too short, the uncovered tokens are excluded from the loss. Null tokens are dropped, empty examples
    produce no segments, and duplicate rows and rows with a null id are packed normally. ``expected_pieces`` is
    only used to size the pools; if omitted, the pieces are materialized and counted first. ``with_bytes`` adds
    ``token_bytes``, the token ids serialized as little-endian unsigned 32-bit integers.
    """
    pieces = _split_examples(
        _normalize_examples(examples, example_id, token_ids, loss_mask), limits
    )
    if expected_pieces is None:
        pieces = materialize(pieces, "pieces")
        expected_pieces = pieces.count()
    # Include tokens in the hash to avoid skew when many examples share an id.
    piece_hash = xxhash64("example_id", "start", F.slice("token_ids", 1, 16))
    pooled = pieces.withColumn(
        "pool", pmod(piece_hash, lit(max(1, -(-expected_pieces // POOL_PIECES))))
    )

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_pool_id, next_id = None, 0
        for pool in iter_key_groups(batches, "pool", max_rows=2 * POOL_PIECES):
            pool_id = pool["pool"][0].as_py()
            next_id = next_id if pool_id == last_pool_id else pool_id << 32
            last_pool_id = pool_id
            for sequences in _pack_pool(pool, limits, next_id):
                next_id += len(sequences)
                if with_bytes:
                    sequences = sequences.append_column(
                        "token_bytes", arrays.token_ids_to_bytes(sequences["token_ids"])
                    )
                yield sequences

    optional_fields = {
        "loss_mask array<boolean>": loss_mask,
        "token_bytes binary": with_bytes,
    }
    schema = ", ".join(
        [
            "sequence_id long",
            _SEGMENTS_SCHEMA,
            "token_ids array<int>",
            *filter(optional_fields.get, optional_fields),
        ]
    )
    n_partitions = expected_pieces * limits.tokens // PARTITION_TOKENS + 1
    return map_batches(
        repartition_and_sort(
            pooled, "pool", *pieces.columns, min_partitions=n_partitions
        ),
        pack_pools,
        schema,
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    with_bytes: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and pack with ``pack_examples``. Null text is treated as empty."""
    texts = docs.select(
        exact_column(doc_id).alias("example_id"), sanitize_text(text).alias("text")
    )
    piece_bytes = _BYTES_PER_TOKEN * min(limits.tokens, limits.loss_tokens)
    expected_pieces = (
        texts.agg(F.sum(floor(octet_length("text") / piece_bytes) + 1)).first()[0] or 0
    )
    examples = with_token_ids(texts, tokenizer_file, end_id)
    return pack_examples(
        examples, limits, expected_pieces=expected_pieces, with_bytes=with_bytes
    )


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Assign items, one per row of ``demands``, to bins. Each must fit in an empty bin. Ties go to the first item."""
    normalized_demands = demands / capacity
    # Weight each dimension by its average demand.
    weighted_demands = np.ascontiguousarray(
        (normalized_demands * normalized_demands.mean(axis=0) / capacity).T
    )
    demands_by_dim = np.ascontiguousarray(demands.T)
    needs_own_bin = ((capacity - demands) < demands.min(axis=0)).any(axis=1)
    bins = [[item] for item in np.flatnonzero(needs_own_bin)]
    unassigned = np.flatnonzero(~needs_own_bin)
    while len(unassigned):
        remaining_capacity = capacity
        candidates = unassigned
        bin_items = []
        while len(candidates):
            best = np.argmax(remaining_capacity @ weighted_demands[:, candidates])
            bin_items.append(candidates[best])
            remaining_capacity = remaining_capacity - demands[candidates[best]]
            still_fits = (
                demands_by_dim[:, candidates] <= remaining_capacity[:, None]
            ).all(axis=0)
            still_fits[best] = False
            candidates = candidates[still_fits]
        bins.append(bin_items)
        unassigned = np.delete(unassigned, np.searchsorted(unassigned, bin_items))
    return bins


def _normalize_examples(
    examples: DataFrame, example_id: str, token_ids: str, loss_mask: str | None
) -> DataFrame:
    key = exact_column(example_id).cast("long").alias("example_id")
    ids = exact_column(token_ids).cast("array<int>")
    if loss_mask is None:
        has_nulls = array_contains(ids, -1).isNull()
        return examples.select(
            key, when(has_nulls, array_compact(ids)).otherwise(ids).alias("token_ids")
        )
    mask = coalesce(exact_column(loss_mask), array().cast("array<boolean>"))
    paired = zip_with(
        ids,
        mask,
        lambda token, loss: struct(
            token.alias("id"), loss.eqNullSafe(True).alias("loss")
        ),
    )
    tokens = examples.select(
        key, F.filter(paired, lambda token: token["id"].isNotNull()).alias("tokens")
    )
    return tokens.select(
        "example_id",
        col("tokens.id").alias("token_ids"),
        col("tokens.loss").alias("loss_mask"),
    )


def _split_examples(examples: DataFrame, limits: SequenceLimits) -> DataFrame:
    n_tokens = size("token_ids")
    array_columns = examples.columns[1:]
    starts = sequence(lit(0), n_tokens - 1, lit(min(limits.tokens, limits.loss_tokens)))
    bounds = array_append(
        _masked_split_offsets(limits) if "loss_mask" in array_columns else starts,
        n_tokens,
    )
    spans = arrays_zip(
        col("bounds").alias("start"), F.slice("bounds", 2, size("bounds")).alias("end")
    )
    pieces = examples.withColumn("bounds", when(n_tokens > 0, bounds)).select(
        *examples.columns, inline(spans)
    )
    return pieces.filter(col("end").isNotNull()).select(
        "example_id",
        col("start").cast("long"),
        n_tokens.cast("long").alias("example_tokens"),
        *[
            F.slice(name, col("start") + 1, col("end") - col("start")).alias(name)
            for name in array_columns
        ],
    )


def _masked_split_offsets(limits: SequenceLimits) -> Column:
    """Return piece start offsets, starting a new piece whenever the next token would exceed a limit."""

    def update_state(state: Column, is_loss_token: Column) -> Column:
        loss = is_loss_token.cast("int")
        starts = state["starts"]
        position = state["place"]
        is_full = (position - element_at(starts, -1) == limits.tokens) | (
            state["loss"] + loss > limits.loss_tokens
        )
        return struct(
            when(is_full, array_append(starts, position))
            .otherwise(starts)
            .alias("starts"),
            (position + 1).alias("place"),
            when(is_full, loss).otherwise(state["loss"] + loss).alias("loss"),
        )

    initial_state = struct(array(lit(0)), lit(0), lit(0)).cast(
        "struct<starts array<int>, place int, loss int>"
    )
    return aggregate("loss_mask", initial_state, update_state)["starts"]


def _pack_pool(
    pool: pa.RecordBatch, limits: SequenceLimits, first_id: int
) -> Iterator[pa.RecordBatch]:
    array_columns = [
        name for name in ("token_ids", "loss_mask") if name in pool.schema.names
    ]
    lengths = pool["token_ids"].value_lengths().to_numpy().astype(np.int64)
    loss_counts = (
        arrays.segment_sums(*arrays.flatten(pool["loss_mask"]))
        if "loss_mask" in array_columns
        else lengths
    )
    bins = pack_bins(
        np.column_stack([lengths, np.ones_like(lengths), loss_counts]),
        np.array(astuple(limits)),
    )
    for batch_start in range(0, len(bins), _SEQUENCES_PER_BATCH):
        batch_bins = bins[batch_start : batch_start + _SEQUENCES_PER_BATCH]
        order, bin_offsets = np.concatenate(batch_bins), arrays.lengths_to_offsets(
            [*map(len, batch_bins)]
        )
        pieces, token_offsets = pool.take(order), arrays.lengths_to_offsets(
            lengths[order]
        )
        segments = {
            "example_id": pieces["example_id"],
            "start": pieces["start"],
            "length": lengths[order],
            "offset": token_offsets[:-1]
            - token_offsets[bin_offsets[arrays.parent_indices(bin_offsets)]],
            "example_tokens": pieces["example_tokens"],
        }
        yield pa.record_batch(
            {
                "sequence_id": first_id + batch_start + np.arange(len(batch_bins)),
                "segments": arrays.to_lists(
                    pa.record_batch(segments).to_struct_array(), bin_offsets
                ),
                **{
                    name: arrays.concat_list_groups(pieces[name], bin_offsets)
                    for name in array_columns
                },
            }
        )
