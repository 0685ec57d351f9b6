"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest

from flowlens.llm.chat import ChatTemplate, format_chats, maximal_conversations
from flowlens.session import local_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_records, collect_shuffle_metrics

pytestmark = pytest.mark.usefixtures("side_by_side")

CHAT_LOG_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chat(*turns: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("session", ["roomy", "cramped"])
def test_renders_only_maximal_conversations(sessions, session):
    rng = random.Random(0)
    messages = [("user", "hi"), ("assistant", "hi"), ("assistant", "é\n")]
    chats = [tuple(rng.choices(messages, k=rng.randrange(1, 6))) for _ in range(200)]
    rows = [
        (conv_id, conv_id + 3 * turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    logs_df = local_table(
        sessions[session], rng.sample(rows, len(rows)) + rows[::7], CHAT_LOG_SCHEMA
    )

    maximal_chats = {
        chat
        for chat in chats
        if not any(other != chat == other[: len(chat)] for other in chats)
    }
    actual = to_records(format_chats(with_conflicting_columns(logs_df)))
    assert sorted(row["conv_id"] for row in actual) == sorted(
        map(chats.index, maximal_chats)
    )
    for row in actual:
        chat = chats[row["conv_id"]]
        assert (row["text"], row["n_turns"], row["n_copies"]) == (
            render_chat(*chat),
            len(chat),
            chats.count(chat),
        )
        trained_texts = [
            row["text"][span["start"] : span["end"]] for span in row["trained_spans"]
        ]
        assert trained_texts == [
            f"{text}<|im_end|>" for role, text in chat if role == "assistant"
        ]


def test_large_conversation_is_hashed_across_slices_and_rendered_in_parts(
    cramped_spark,
):
    chat = [
        ("assistant" if turn % 2 else "user", f"line {turn}") for turn in range(3000)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, n_turns in enumerate([2999, 3000])
        for turn, message in enumerate(chat[:n_turns])
    ]
    parts = to_records(
        format_chats(
            local_table(cramped_spark, rows, CHAT_LOG_SCHEMA), part_chars=5000
        ).orderBy("start")
    )
    full_text = render_chat(*chat)
    assert {part["conv_id"] for part in parts} == {1} and "".join(
        part["text"] for part in parts
    ) == full_text
    for part in parts:
        assert len(part["text"]) < 5100 and full_text.startswith(
            part["text"], part["start"]
        )
        assert all(
            part["text"].startswith("line", span["start"])
            for span in part["trained_spans"]
        )


def test_shuffles_retained_text_once_and_never_shuffles_snapshot_text(snug_spark):
    snapshots = [(chat, length) for chat in range(100) for length in range(1, 5)]
    rows = [
        (conv_id, turn, "user", f"{chat} {turn}".ljust(5000))
        for conv_id, (chat, length) in enumerate(snapshots)
        for turn in range(length)
    ]
    shuffle_bytes = sum(
        size
        for _, size in collect_shuffle_metrics(
            format_chats(local_table(snug_spark, rows, CHAT_LOG_SCHEMA))
        )
    )
    assert 1 < shuffle_bytes / (100 * 4 * 5000) < 1.1


def test_handles_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (None, None, "user", "last"),
        (None, 5, None, None),
        (1, 0, "user", "<|im_end|>"),
        (2, 0, "user", long_text),
    ]
    rows += [
        (3, 0, "user", "a"),
        (3, 0, "user", "b"),
        (4, 7, "user", "b"),
        (4, 7, "user", "a"),
    ]
    rows += [(5, 0, "ab", "c"), (6, 0, "a", "bc")]
    chats_by_id = {
        row["conv_id"]: row
        for row in to_records(format_chats(local_table(spark, rows, CHAT_LOG_SCHEMA)))
    }
    assert {conv_id: row["n_copies"] for conv_id, row in chats_by_id.items()} == {
        None: 1,
        1: 1,
        2: 1,
        3: 2,
        5: 1,
        6: 1,
    }
    assert chats_by_id[None]["text"] == render_chat(("unknown", ""), ("user", "last"))
    assert chats_by_id[2]["text"] == render_chat(("user", long_text))
    assert [
        conv_id for conv_id, row in chats_by_id.items() if row["imitates_markup"]
    ] == [1]


def test_renders_custom_template(spark):
    logs_df = local_table(
        spark,
        [(0, 0, "Q", "why?"), (1, 0, "Q", "why?"), (1, 1, "A", "because")],
        CHAT_LOG_SCHEMA,
    )
    (row,) = format_chats(
        logs_df, ChatTemplate("### ", ": ", "</s>", "\n\n", trained_role="A")
    ).collect()
    assert (row.text, row.trained_spans) == (
        "### Q: why?</s>\n\n### A: because</s>\n\n",
        [(24, 35)],
    )
    assert maximal_conversations(logs_df).collect() == [(1, 1)]


def test_handles_empty_input(spark):
    assert format_chats(local_table(spark, [], CHAT_LOG_SCHEMA)).collect() == []
