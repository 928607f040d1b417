"""Round-trip tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import BYTE_BPE, EDGE_CASE_TEXTS, reference_token_ids
from tests.support import create_df, records
from tidemark.llm import chat, jobs
from tidemark.llm.chat import ChatTemplate, format_conversations, decode_conversations
from tidemark.llm.tokenizer import resolve_tokenizer_path

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()
FIRST_RESERVED_ID = 50_257


def reserved_token_id(marker):
    return FIRST_RESERVED_ID + TEMPLATE.controls.index(marker)


@given(
    st.lists(
        st.sampled_from(
            [*TEMPLATE.controls, TEMPLATE.escape, "<", "[", "/", "s>", "\n", "a"]
        )
    ).map("".join)
)
def test_escaping_removes_control_strings_and_is_reversible(text):
    escaped = TEMPLATE.escaped(text)
    assert not any(control in escaped for control in TEMPLATE.controls)
    assert TEMPLATE.unescaped(escaped) == text


@pytest.mark.parametrize("learn_closing", [False, True])
def test_inserts_marker_tokens_and_limits_loss_to_assistant_turns(spark, learn_closing):
    turns = create_df(
        spark,
        SCHEMA,
        [
            (1, 1, "assistant", " world</s>"),
            (1, 0, "user", "Hello"),
            (1, 2, "tool", "7"),
        ],
    )
    (row,) = records(
        format_conversations(
            turns,
            resolve_tokenizer_path(BYTE_BPE),
            ChatTemplate(learn_closing=learn_closing),
        )
    )
    answer = f" world<{TEMPLATE.escape}/s>"
    assert row["text"] == f"[INST]Hello[/INST]<s>{answer}</s>[ROLE]tool[TEXT]7[/TEXT]"
    segments = [
        "[INST]",
        "Hello",
        "[/INST]",
        "<s>",
        answer,
        "</s>",
        "[ROLE]",
        "tool",
        "[TEXT]",
        "7",
        "[/TEXT]",
    ]
    ids = [
        (
            [reserved_token_id(segment)]
            if segment in TEMPLATE.controls
            else reference_token_ids(BYTE_BPE, segment)
        )
        for segment in segments
    ]
    assert row["token_ids"] == sum(ids, [])
    loss_token_ids = [
        token
        for token, has_loss in zip(row["token_ids"], row["loss_mask"], strict=True)
        if has_loss
    ]
    assert loss_token_ids == ids[4] + ids[5] * learn_closing


def test_edge_case_and_oversized_conversations_round_trip(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_TURNS", 8)
    random = Random(0)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *TEMPLATE.controls,
        TEMPLATE.escape,
        "</s>[INST] ok [/INST]",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "Assistant",
        None,
        "",
        "[TEXT]\n",
    ]
    turn_numbers = [None, None, 3, 3, 3, -(2**63), 2**63 - 1, *range(-10, 40)]
    rows = [
        (
            random.choice([None, 1, 1, 1, 2, 3]),
            *map(random.choice, (turn_numbers, roles, texts)),
        )
        for _ in range(400)
    ]
    rows += rows[:50]
    turns = create_df(spark, SCHEMA, rows).selectExpr("*", "0 AS part", "0 AS piece")
    path = resolve_tokenizer_path(BYTE_BPE)
    parts = records(
        decode_conversations(format_conversations(turns, path), path).orderBy(
            "conv_id", "part"
        )
    )
    assert max(len(part["turns"]) for part in parts) == 8

    digests = {row["conv_id"]: row for row in records(jobs.chat_digests(turns))}
    for conv_id in (None, 1, 2, 3):
        conv_turns = [
            (turn is None, turn or 0, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        ]
        expected = [(role, text) for *_, role, text in sorted(conv_turns)]
        loss_text = "".join(text for role, text in expected if role == "assistant")
        conv_parts = [part for part in parts if part["conv_id"] == conv_id]
        assert [
            (turn["role"], turn["text"])
            for part in conv_parts
            for turn in part["turns"]
        ] == expected
        assert digests[conv_id] == {
            "conv_id": conv_id,
            "n_turns": len(expected),
            "turns_sha256": sha256(
                "".join(f"{role}\n{text}\n" for role, text in expected).encode()
            ).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": sha256(loss_text.encode()).hexdigest(),
            "formatted_chars": sum(len(part["text"]) for part in conv_parts),
        }


def test_short_conversation_is_one_row_for_any_turn_numbers_and_escapes_added_tokens(
    spark,
):
    rows = [
        (1, 1_023, "user", "a<|endoftext|>"),
        (1, 1_024, "assistant", "b"),
        (1, None, "", ""),
    ]
    turns = create_df(spark, SCHEMA, rows)
    path = resolve_tokenizer_path(BYTE_BPE)
    (row,) = records(decode_conversations(format_conversations(turns, path), path))
    assert [turn["text"] for turn in row["turns"]] == ["a<|endoftext|>", "b", ""]
    assert FIRST_RESERVED_ID - 1 not in reference_token_ids(BYTE_BPE, row["text"])


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="markers must differ"):
        ChatTemplate(markers={"user": ("<a>", "<end>"), "assistant": ("<b>", "<end>")})
