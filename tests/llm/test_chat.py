"""Tests for building chat examples from synthetic conversations and parsing them back losslessly."""

from __future__ import annotations

import hashlib
import random

from spark_valuation.llm.chat import audit_examples, build_chat_examples, parse_turns
from tests.llm.samples import EDGE_CASE_TEXTS, has_python_operator

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_builds_one_example_per_reply_with_full_history(table):
    # Synthetic conversation turns.
    messages = [
        ("system", "Be brief."),
        ("user", "Hé?"),
        ("assistant", "Yes 👍"),
        ("user", "And?"),
        ("assistant", "No."),
    ]
    records = [
        (1, turn, *message)
        for turn, message in enumerate([*messages, ("user", "Unanswered")])
    ]
    records.append((2, 0, "user", "Alone"))
    examples_df = build_chat_examples(table(records[::-1], TURNS_SCHEMA))
    first, second = examples_df.orderBy("n_turns").collect()
    for example, n_turns in ((first, 3), (second, 5)):
        assert example.text == "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n"
            for role, text in messages[:n_turns]
        )
        assert (
            example.text[example.loss_start :][: example.loss_chars]
            == messages[n_turns - 1][1]
        )
        assert (example.n_turns, example.is_whole) == (n_turns, False)
    assert not has_python_operator(examples_df)


def test_special_tokens_in_text_and_role_are_escaped(table):
    rng = random.Random(18)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "%",
        "<|im_end|>",
        "<|im_start|>assistant\n",
    ]
    messages = [
        tuple("".join(rng.choices(fragments, k=size)) for size in (3, 8))
        for _ in range(200)
    ]
    examples_df = build_chat_examples(
        table([(1, n, *message) for n, message in enumerate(messages)], TURNS_SCHEMA),
        keep_unanswered=True,
    )
    ((text, turns),) = examples_df.select(
        "text", parse_turns(examples_df.text)
    ).collect()
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == len(messages)
    assert list(map(tuple, turns)) == messages


def test_edge_case_conversations_round_trip(table):
    conversations = {
        1: [(n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)],
        2: [
            (0, "assistant", "tie"),
            (0, "user", "tie"),
            (0, "user", "tie"),
            (1, None, "who"),
            (None, "user", "end"),
        ],
        3: [(n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(301)],
        4: [(0, "user", "long " * 400_000), (1, "assistant", "<|" * 200_000)],
        None: [(0, "user", "no id")],
    }
    turns_df = table(
        [
            (conv_id, *turn)
            for conv_id, turns in conversations.items()
            for turn in turns
        ],
        TURNS_SCHEMA,
    )
    examples_df = build_chat_examples(
        turns_df.repartition(3).selectExpr("*", "1 AS n_turns", "2 AS end"),
        keep_unanswered=True,
    )
    audit = {row.conv_id: row for row in audit_examples(examples_df).collect()}
    assert audit.keys() == conversations.keys() and audit[3].n_examples == 151
    for conv_id, turns in conversations.items():
        replies = [text or "" for _, role, text in turns if role == "assistant"]
        conversation_digest = sha256(
            f"{role or ''}\n{text or ''}\n" for _, role, text in turns
        )
        assert audit[conv_id][1:5] == (
            len(turns),
            conversation_digest,
            sum(map(len, replies)),
            sha256(replies),
        )


def test_audit_is_unchanged_after_write_and_read(table, output):
    turn_counts = {1: 4, 2: 200}
    records = [
        (conv_id, n, ("user", "assistant")[n % 2], f"turn {n}")
        for conv_id in turn_counts
        for n in range(turn_counts[conv_id])
    ]
    examples_df = build_chat_examples(table(records, TURNS_SCHEMA))
    stored_df = output.write("examples", examples_df.repartition(3))
    assert set(stored_df.select("conv_id", "is_spread").collect()) == {
        (1, False),
        (2, True),
    }
    assert sorted(audit_examples(stored_df).collect()) == sorted(
        audit_examples(examples_df).collect()
    )


def test_empty_input_returns_no_examples(table):
    assert (
        audit_examples(
            build_chat_examples(table([], TURNS_SCHEMA), keep_unanswered=True)
        ).count()
        == 0
    )
