"""Tests for deduplicating and rendering chat logs. All turns are synthetic test data."""

from __future__ import annotations

from random import Random

from grantbook.llm.chats import ChatTemplate, format_chats
from tests.llm.support import sort_rows, table


def test_prefix_deduplication_matches_brute_force(spark, as_if_large):
    rng = Random(6)
    messages = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = [tuple(rng.choices(messages, k=rng.randint(1, 5))) for _ in range(300)]
    long_chat = tuple(rng.choices(messages, k=700))
    chats += [long_chat[:-1], long_chat, long_chat]
    rows = [
        (conv_id, conv_id % 3 + 2 * index, role, text)
        for conv_id, chat in enumerate(chats)
        for index, (role, text) in enumerate(chat)
    ]
    turns_df = table(
        spark,
        "conversations",
        rng.sample(rows, len(rows)) + rows[:50],
        extra=["block", "digest", "part"],
    )
    actual = {}
    for row in sorted(
        format_chats(turns_df, ChatTemplate("", ":", ";"), turns_per_part=4).collect()
    ):
        assert row.n_turns <= 4
        actual[row.conv_id, row.n_copies] = (
            actual.get((row.conv_id, row.n_copies), "") + row.text
        )

    proper_prefixes = {chat[:length] for chat in chats for length in range(len(chat))}
    assert actual == {
        (chats.index(chat), chats.count(chat)): "".join(
            f"{role}:{text};" for role, text in chat
        )
        for chat in set(chats) - proper_prefixes
    }


def test_trained_spans_cover_assistant_turns(spark):
    rows = [
        (1, 7, "assistant", "Oui 😀"),
        (1, 2, "user", "Ça va ?"),
        (1, None, "system", ""),
        (1, 9, None, None),
    ]
    rows += [
        (1, 10, "assistant", "x" * 10**6),
        (None, 0, "user", "lost"),
        (2, 0, "user", "a"),
        (2, 0, "user", "b"),
    ]
    first, second = sorted(format_chats(table(spark, "conversations", rows)).collect())
    assert first.text.startswith(
        "<|im_start|>system\n<|im_end|>\n<|im_start|>user\nÇa va ?<|im_end|>\n"
        "<|im_start|>assistant\nOui 😀<|im_end|>\n<|im_start|>unknown\n<|im_end|>\n"
    )
    assistant_texts = [first.text[start:end] for start, end in first.trained_spans]
    assert assistant_texts == ["Oui 😀<|im_end|>\n", "x" * 10**6 + "<|im_end|>\n"]
    assert sort_rows([first[:4], second[:4]]) == [(1, 0, 5, 1), (2, 0, 2, 1)]


def test_empty_input_returns_no_conversations(spark):
    assert format_chats(table(spark, "conversations", [])).isEmpty()
