"""Tests for chat formatting. All conversations are synthetic, including those that mimic the template's markers."""

import random
from hashlib import sha256

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from earlytally.llm.chat import ChatTemplate, format_chats, summarize_formatted_chats
from tests.llm.support import make_df, get_query_plan, with_conflicting_columns
from tests.support import collect_sorted_rows

FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<|im_",
    "end|>",
    "&#60;|im_end|>",
    "&#38;#",
    "&#10;",
    "&",
    "#",
    "\n",
    "\\",
    "😀",
    " ",
]


def test_preserves_plain_text_and_loss_mask_covers_assistant_turns(spark):
    turns = [(1, 1, "assistant", "é < 3 &#233;"), (1, 0, "user", "Hi\nthere")]
    parts = format_chats(
        with_conflicting_columns(
            make_df(spark, "conversations", turns), "part", "formatted"
        )
    )
    expected = "<|im_start|>user\nHi\nthere<|im_end|>\n<|im_start|>assistant\né < 3 &#233;<|im_end|>\n"
    assert collect_sorted_rows(parts) == [(1, 0, 2, expected, [(58, 70)])]
    assert expected[58:70] == "é < 3 &#233;"
    assert not any(
        word in get_query_plan(summarize_formatted_chats(parts))
        for word in ("Python", "Pandas", "Arrow")
    )


def test_adversarial_turns_round_trip(spark):
    rng = random.Random(0)

    def make_fuzz_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6)))

    chats = {
        i: [
            (rng.choice(("user", "assistant", make_fuzz_text())), make_fuzz_text())
            for _ in range(7)
        ]
        for i in range(200)
    }
    turns = [
        (conv_id, turn_index, *turn)
        for conv_id, chat in chats.items()
        for turn_index, turn in enumerate(chat)
    ]
    parts = format_chats(make_df(spark, "conversations", turns), turns_per_part=3)
    for part in parts.collect():
        assert (
            part.formatted.count("<|im_start|>")
            == part.formatted.count("<|im_end|>")
            == part.n_turns
        )
    report = summarize_formatted_chats(parts).collect()
    assert len(report) == len(chats)
    for row in report:
        transcript = "".join(f"{role}\n{text}\n" for role, text in chats[row.conv_id])
        target = "".join(
            text for role, text in chats[row.conv_id] if role == "assistant"
        )
        assert row[1:5] == (
            7,
            sha256(transcript.encode()).hexdigest(),
            len(target),
            sha256(target.encode()).hexdigest(),
        )


def test_handles_nulls_ties_and_duplicate_turn_numbers(spark):
    tied_turns = [(None, i % 2, "user", f"{i % 5}") for i in range(40)]
    edge_cases = [
        (2, None, "user", "last"),
        (2, 0, None, None),
        (2, 1, "b", "x" * 300_000),
        (2, 1, "a", ""),
        (2, 1, "a", ""),
    ]
    parts = format_chats(
        make_df(spark, "conversations", tied_turns + edge_cases).repartition(4),
        turns_per_part=8,
    )
    parsed_turns = {None: [], 2: []}
    for conv_id, _, turns in collect_sorted_rows(
        parts.select("conv_id", "part", ChatTemplate().parse(F.col("formatted")))
    ):
        assert len(turns) <= 8
        parsed_turns[conv_id] += turns
    assert parsed_turns[None] == [
        (role, text) for _, role, text in sorted(turn[1:] for turn in tied_turns)
    ]
    assert parsed_turns[2] == [
        ("", ""),
        ("a", ""),
        ("a", ""),
        ("b", "x" * 300_000),
        ("user", "last"),
    ]


def test_raises_when_template_does_not_round_trip(spark):
    turns = make_df(spark, "conversations", [(1, 0, "user", "ends in half a marker =")])
    with pytest.raises(PySparkException, match="parse back"):
        format_chats(turns, ChatTemplate(start="<s>", end="==")).collect()


def test_empty_table(spark):
    assert (
        summarize_formatted_chats(
            format_chats(make_df(spark, "conversations", []))
        ).collect()
        == []
    )
