"""Tests for preference pair formatting, using synthetic chat turns."""

import re

import pytest

from modelmill.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpus import documents
from tests.support import explain_plan

TEMPLATE = ChatTemplate("<", ">", ";", trained_role="a")
# (chosen turns, rejected turns, expected status, expected prompt). Each turn is a role letter followed by its text.
PAIRS = [
    (["shi", "uq", "ayes"], ["shi", "uq", "ano"], "ok", "<s>hi;<u>q;"),
    (
        ["uq", "a1", "umore", "asame"],
        ["uq", "a2", "umore", "asame", "uthanks"],
        "ok",
        "<u>q;",
    ),
    (
        ["uq", "ax", "u😀", "a<a>😀;"],
        ["uq", "ax", "uother", "a" + "long " * 50_000],
        "ok",
        "<u>q;<a>x;",
    ),
    (["uq", "ax"], ["sq", "ax"], "ok", ""),
    (["uq", "ax"], ["uq", "ax"], "identical", "<u>q;<a>x;"),
    (["uq", "ax"], ["uq"], "no_answer", "<u>q;"),
    (["uq", "ax", "u1"], ["uq", "ax", "u2"], "no_answer", "<u>q;<a>x;"),
    ([], ["uq", "ax"], "unpaired", ""),
    (
        *[
            ["uq", "ax"] * 40 + [diverging_turn] + ["uq", "ax"] * 9
            for diverging_turn in ("a1", "a2")
        ],
        "ok",
        "<u>q;<a>x;" * 40,
    ),
]


def _create_conversations_df(spark, rows):
    turns_df = documents(
        spark, rows, "conv_id bigint, place bigint, role string, text string"
    ).drop("turn")
    return turns_df.withColumnRenamed("place", "turn").selectExpr(
        "*", "0 AS side", "0 AS position", "0 AS prompt"
    )


def _create_pair_side_df(spark, side, step):
    rows = [
        (pair_id, step * i, turn[0], turn[1:])
        for pair_id, pair in enumerate(PAIRS)
        for i, turn in enumerate(pair[side])
    ]
    return _create_conversations_df(spark, rows[::-1])


@pytest.mark.parametrize("turns_per_row", [1024, 3])
def test_common_prefix_becomes_prompt_and_loss_mask_covers_responses(
    request, spark, turns_per_row
):
    if turns_per_row == 3:
        request.getfixturevalue("every_group_is_hot")
    chosen_df = _create_pair_side_df(spark, 0, step=1)
    rejected_df = _create_pair_side_df(spark, 1, step=10)
    rows = sorted(
        format_preferences(
            chosen_df, rejected_df, TEMPLATE, turns_per_row=turns_per_row
        ).collect()
    )
    for pair_id, (*sides, status, prompt) in enumerate(PAIRS):
        parts = [row for row in rows if row.pair_id == pair_id]
        assert [part.part for part in parts] == list(
            range(-(-max(map(len, sides)) // turns_per_row))
        )
        assert {part.status for part in parts} == {status} and "".join(
            part.prompt for part in parts
        ) == prompt
        for side, turns in zip(("chosen", "rejected"), sides):
            full_text = "".join(f"<{turn[0]}>{turn[1:]};" for turn in turns)
            assert prompt + "".join(part[side] for part in parts) == full_text
            target_texts = [
                part[side][start:end]
                for part in parts
                for start, end in part[f"{side}_mask"]
            ]
            assert target_texts == [
                f"{turn[1:]};"
                for turn in turns[parts[0].prompt_turns :]
                if turn[0] == "a"
            ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    shared_rows = [
        (1, 0, "user", "b"),
        *[(1, 0, "system", None)] * 2,
        (1, 1, None, "c"),
        (None, 0, "user", "x"),
    ]
    chosen, rejected = (
        [*rows, (1, None, "assistant", text)]
        for rows, text in ((shared_rows, ""), (shared_rows[::-1], "no"))
    )
    formatted_df = format_preferences(
        _create_conversations_df(spark, chosen),
        _create_conversations_df(spark, rejected),
    )
    (row,) = formatted_df.collect()
    assert row.prompt == "".join(
        f"<|im_start|>{turn}<|im_end|>\n"
        for turn in ("system\n", "user\nb", "unknown\nc")
    )
    assert (row.status, row.chosen, row.chosen_mask) == (
        "ok",
        "<|im_start|>assistant\n<|im_end|>\n",
        [(22, 33)],
    )
    assert not re.search("Python|Arrow", explain_plan(formatted_df))


def test_empty_input_returns_no_rows(spark):
    assert format_preferences(
        _create_conversations_df(spark, []), _create_conversations_df(spark, [])
    ).isEmpty()
