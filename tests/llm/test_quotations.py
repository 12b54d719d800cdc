"""Tests for reply linking and chat formatting. All messages are synthetic."""

import random

from hourlake.llm import quotations
from hourlake.operators import sequences
from tests.comparison import assert_same_rows
from tests.llm.corpus import TextGenerator, with_extra_columns

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_links_replies_to_quoted_messages(spark):
    texts = [
        "Which oven is best? I bake rye bread every week.",
        "On Monday, Ann wrote:\n> which OVEN is\n> best?\n\nTake the steam one.",
        "> I bake rye bread every week.\nRye needs a long rest.",
        ">> Which oven is best?\r\n> Take the steam one.\r\nIs it costly?",
        "No.",
        "> Nobody here said this.\nOdd.",
    ]
    rows = [(1, 10 * i, "ab"[i % 2], text) for i, text in enumerate(texts)]
    rows.append((2, 0, "c", "> Take the steam one.\nElsewhere."))
    actual = quotations.format_chats(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    main_dialogue = (
        f"<|a|>\n{texts[0]}<|end|>\n<|b|>\nTake the steam one.<|end|>\n"
        "<|b|>\nIs it costly?<|end|>\n<|a|>\nNo.<|end|>\n<|b|>\nOdd.<|end|>"
    )
    expected = [
        (1, 1, 0, None, [0, 10, 30, 40, 50], 2, main_dialogue),
        (1, 3, 0, 1, [20], 1, "<|a|>\nRye needs a long rest.<|end|>"),
        (2, 1, 0, None, [0], 0, "<|c|>\nElsewhere.<|end|>"),
    ]
    assert_same_rows(actual, expected)


def test_large_random_thread_matches_sequential_traversal(spark, monkeypatch):
    monkeypatch.setattr(sequences, "SMALLEST_CROWD", 50)
    monkeypatch.setattr(quotations, "BLOCK_MESSAGES", 16)
    gen, rng = TextGenerator(), random.Random(1)
    bodies = []
    rows = []
    dialogue_ids = {}
    dialogues = {}
    answered = set()
    for turn in range(200):
        parent = max(turn - rng.choice([1, 2, 2, 2, 2, 2]), 0) if turn else None
        bodies.append(gen.text(12))
        rows.append(
            (
                1,
                turn,
                "user",
                f"> {bodies[parent]}\n{bodies[turn]}" if turn else bodies[0],
            )
        )
        dialogue_ids[turn] = (
            turn + 1 if not turn or parent in answered else dialogue_ids[parent]
        )
        dialogues.setdefault(dialogue_ids[turn], []).append(turn)
        answered.add(parent)
    actual = quotations.format_chats(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), max_turns=5
    )
    expected = [
        (dialogue, start // 5, turns[start : start + 5])
        for dialogue, turns in dialogues.items()
        for start in range(0, len(turns), 5)
    ]
    assert_same_rows(actual.select("dialogue", "part", "turns"), expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = TextGenerator().text(50_000)
    rows = [
        (None, None, None, None),
        (None, 1, "b", long_text),
        (None, 1, "b", long_text),
    ]
    rows += [(None, 1, "a", "")]
    rows += [(None, 2, "a", "2 > 1"), (None, 3, "a", f"{'>' * 20_000} {long_text}")]
    messages = with_extra_columns(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), "position", "thread", "lines"
    )
    expected = [
        (None, 1, None, None, "", None, False),
        (None, 2, 1, "a", "", 1, False),
        (None, 3, 1, "b", long_text, 2, False),
        (None, 4, 2, "a", "2 > 1", 3, False),
        (None, 5, 3, "a", "", 3, True),
    ]
    assert_same_rows(quotations.link_replies(messages), expected)
    assert quotations.format_chats(messages.limit(0)).isEmpty()
