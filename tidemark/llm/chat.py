"""Convert conversations to token ids with a loss mask.

Markers and texts are never encoded as one string. Each text is encoded separately and the markers' reserved
ids are inserted in between, so no text can produce a marker and no token crosses a loss mask boundary.
Control strings inside a text are also escaped, so the formatted text is as unambiguous as the token ids.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tidemark.functions.numbers import int_divide
from tidemark.llm import arrays
from tidemark.llm.bpe import BpeCodec, BroadcastCodec
from tidemark.llm.runtime import map_batches, sanitize_text
from tidemark.operators.columns import exact_column
from tidemark.operators.joins import broadcast_or_salted_join

PART_TURNS = 1_024

_SEGMENTS_PER_TURN, _TEXT_SEGMENT = 5, 3
_STANDARD_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
_FORMATTED_SCHEMA = "text string, token_ids array<int>, loss_mask array<boolean>"
_DECODED_SCHEMA = "turns array<struct<role string, text string>>, loss_text string"
_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})


@dataclass(frozen=True)
class ChatTemplate:
    """Marker, loss mask and escaping settings for conversation turns.

    ``markers`` maps a role to its opening and closing marker. Any other role is written by name between the first
    two ``named_markers``, and the third closes its text. The loss mask covers the texts of the ``learned`` roles,
    plus their closing markers if ``learn_closing`` is set. Inside a text, the invisible ``escape`` character is
    doubled, and one is inserted after the first character of every control string and ``also_escaped`` string.
    """

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=_STANDARD_MARKERS.copy
    )
    named_markers: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    learned: tuple[str, ...] = ("assistant",)
    learn_closing: bool = False
    escape: str = "\N{WORD JOINER}"
    also_escaped: tuple[str, ...] = ()

    def __post_init__(self):
        valid_controls = {
            control
            for control in self.controls
            if len(control) > 1 and self.escape not in control
        }
        if len(valid_controls) < len(self.controls):
            raise ValueError(
                "markers must differ, have two characters or more, and not hold the escape character"
            )

    @cached_property
    def controls(self) -> list[str]:
        """The control strings, ordered by reserved token id. Reserved ids start after the vocabulary's ids."""
        return [
            *self.named_markers,
            *(marker for pair in self.markers.values() for marker in pair),
        ]

    def escaped(self, text: str) -> str:
        """Escape ``text`` so that it contains no control strings."""
        doubled_text = text.replace(self.escape, 2 * self.escape)
        unsafe_strings = [*self.controls, *self.also_escaped]
        if not any(control in doubled_text for control in unsafe_strings):
            return doubled_text
        first_char_pattern = f"(?s)(?={'|'.join(map(re.escape, unsafe_strings))})."
        return re.sub(
            first_char_pattern, lambda match: match[0] + self.escape, doubled_text
        )

    def unescaped(self, text: str) -> str:
        """Reverse the escaping applied by ``escaped``."""
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", text)

    def segments(self, role: str, text: str) -> tuple[str, str, str, str, str]:
        """Return a turn as (marker, role, marker, text, marker). The first two are empty for roles in ``markers``."""
        if role in self.markers:
            return (
                "",
                "",
                self.markers[role][0],
                self.escaped(text),
                self.markers[role][1],
            )
        role_marker, text_marker, closing_marker = self.named_markers
        return (
            role_marker,
            self.escaped(role),
            text_marker,
            self.escaped(text),
            closing_marker,
        )


def format_conversations(
    turns: DataFrame,
    tokenizer_file: str,
    template: ChatTemplate = ChatTemplate(),
    *,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Format and tokenize conversations with a byte-level BPE tokenizer.

    Returns the columns ``conv_id``, ``part``, ``text``, ``token_ids`` and ``loss_mask``.

    Each input row is one turn, and duplicates are kept. Turns are ordered by turn number (nulls last), then by role
    and text. A null role or text is treated as empty, rows with a null conversation id form one conversation, and
    empty input returns no rows. The vocabulary's added tokens are escaped like markers.

    A conversation of up to ``PART_TURNS`` turns produces one row. Longer ones are split to bound task memory: a new
    row starts at every multiple of ``PART_TURNS`` in the turn number, and whenever a row reaches that many turns.
    Concatenate the rows in ``part`` order to reassemble the conversation.
    """
    added_tokens = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))[
        "added_tokens"
    ]
    template = replace(
        template,
        also_escaped=(
            *template.also_escaped,
            *(token["content"] for token in added_tokens),
        ),
    )
    turn_number = exact_column(turn).cast("long")
    keyed_df = turns.select(
        exact_column(conv_id).alias("conv_id"),
        xxhash64(exact_column(conv_id)).alias("key"),
        coalesce(int_divide(turn_number, lit(PART_TURNS)), lit(2**63 - 1)).alias(
            "stretch"
        ),
        struct(
            turn_number.isNull(),
            turn_number,
            sanitize_text(role).alias("role"),
            sanitize_text(text).alias("text"),
        ).alias("turn"),
    )
    long_convs_df = keyed_df.groupBy("key").count().filter(col("count") > PART_TURNS)
    turn_bucket = when(col("count").isNotNull(), col("stretch")).otherwise(0)
    keyed_df = broadcast_or_salted_join(
        keyed_df, long_convs_df, "key", "left"
    ).withColumn("stretch", turn_bucket)
    row_index = (
        row_number().over(Window.partitionBy("conv_id", "stretch").orderBy("turn")) - 1
    )
    grouped_turns = keyed_df.withColumn(
        "piece", int_divide(row_index, lit(PART_TURNS))
    ).groupBy("conv_id", "stretch", "piece")
    chunks_df = grouped_turns.agg(sort_array(collect_list("turn")).alias("turns"))

    codec = BroadcastCodec(turns.sparkSession, tokenizer_file)
    parts_df = chunks_df.select(
        "conv_id", struct("stretch", "piece").alias("part"), "turns"
    )
    return _map_columns(
        parts_df,
        ["turns"],
        lambda turn_lists: _format_batch(turn_lists, codec.get(), template),
        _FORMATTED_SCHEMA,
    )


def decode_conversations(
    formatted_df: DataFrame,
    tokenizer_file: str,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Replace ``token_ids`` and ``loss_mask`` with the decoded ``turns`` and the unescaped ``loss_text``."""
    codec = BroadcastCodec(formatted_df.sparkSession, tokenizer_file)
    input_df = formatted_df.drop("turns", "loss_text")
    return _map_columns(
        input_df,
        ["token_ids", "loss_mask"],
        lambda *columns: _read(*columns, codec.get(), template),
        _DECODED_SCHEMA,
    )


def _map_columns(
    df: DataFrame,
    input_cols: list[str],
    batch_fn: Callable[..., pa.RecordBatch],
    output_schema: str,
) -> DataFrame:
    """Replace ``input_cols`` with the columns that ``batch_fn`` computes from them.

    A column UDF would keep several copies of both the input and the output on the heap.
    """

    def replace_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(input_cols)
            computed = batch_fn(*batch.select(input_cols).columns)
            yield pa.record_batch(
                passthrough.columns + computed.columns,
                names=passthrough.column_names + computed.column_names,
            )

    schema = StructType(
        [*df.drop(*input_cols).schema.toNullable(), *StructType.fromDDL(output_schema)]
    )
    return map_batches(df, replace_columns, schema.toDDL())


def _format_batch(
    conversations: pa.Array, codec: BpeCodec, template: ChatTemplate
) -> pa.RecordBatch:
    turns = conversations.flatten()
    first_reserved_id = len(codec.vocabulary.token_bytes)
    roles = turns.field("role").to_pylist()
    texts = turns.field("text").to_pylist()
    segments = pa.array(
        chain.from_iterable(map(template.segments, roles, texts)), pa.string()
    )
    conv_offsets = _SEGMENTS_PER_TURN * arrays.lengths_to_offsets(
        conversations.value_lengths().to_numpy()
    )

    # An escaped text never equals a control string, so this lookup only matches markers.
    control_indices = pc.index_in(segments, pa.array(template.controls))
    control_ids = pa.array(
        [[first_reserved_id + index] for index in range(len(template.controls))],
        pa.list_(pa.int32()),
    )
    token_ids = pc.coalesce(
        control_ids.take(control_indices),
        codec.encode_ordinary(pc.if_else(control_indices.is_null(), segments, "")),
    )

    token_offsets = arrays.lengths_to_offsets(token_ids.value_lengths().to_numpy())
    loss_segments = (
        _SEGMENTS_PER_TURN
        * np.flatnonzero([role in template.learned for role in roles])
        + _TEXT_SEGMENT
    )
    mask_deltas = np.zeros(token_offsets[-1] + 1, np.int8)
    mask_deltas[token_offsets[loss_segments]] += 1
    mask_deltas[token_offsets[loss_segments + 1 + template.learn_closing]] -= 1
    columns = {
        "text": pc.binary_join(arrays.to_lists(segments, conv_offsets), ""),
        "token_ids": arrays.concat_list_groups(token_ids, conv_offsets),
        "loss_mask": arrays.to_lists(
            np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0, token_offsets[conv_offsets]
        ),
    }
    return pa.record_batch(columns)


def _read(
    token_ids: pa.Array, loss_masks: pa.Array, codec: BpeCodec, template: ChatTemplate
) -> pa.RecordBatch:
    """Decode the segment after each marker twice: in full for ``turns``, and filtered by the mask for ``loss_text``."""
    (flat_ids, row_offsets), mask = (
        arrays.flatten(token_ids),
        arrays.flatten(loss_masks)[0],
    )
    first_reserved_id = len(codec.vocabulary.token_bytes)
    marker_positions = np.flatnonzero(flat_ids >= first_reserved_id)
    segment_offsets = np.r_[marker_positions, len(flat_ids)]
    full_texts = codec.decode(arrays.to_lists(flat_ids, segment_offsets)).to_pylist()
    masked_texts = codec.decode(
        arrays.to_lists(
            flat_ids[mask], arrays.lengths_to_offsets(mask)[segment_offsets]
        )
    ).to_pylist()
    markers = [
        template.controls[index]
        for index in flat_ids[marker_positions] - first_reserved_id
    ]
    role_by_marker = {
        opening_marker: role for role, (opening_marker, _) in template.markers.items()
    }

    def parse_turn(index: int) -> tuple[str, str]:
        role = (
            role_by_marker[markers[index]]
            if markers[index] in role_by_marker
            else template.unescaped(full_texts[index - 1])
        )
        return role, template.unescaped(full_texts[index])

    turns = []
    loss_texts = []
    text_markers = {*role_by_marker, template.named_markers[1]}
    for start, end in pairwise(np.searchsorted(marker_positions, row_offsets)):
        turns.append(
            [
                parse_turn(index)
                for index in range(start, end)
                if markers[index] in text_markers
            ]
        )
        loss_texts.append("".join(map(template.unescaped, masked_texts[start:end])))
    columns = {
        "turns": pa.array(turns, pa.list_(_TURN_TYPE)),
        "loss_text": pa.array(loss_texts, pa.string()),
    }
    return pa.record_batch(columns)
