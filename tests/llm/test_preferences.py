"""Tests for preference pair formatting. All chat turns are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from ordermart.llm.preferences import ChatTemplate, union_sides, format_preferences
from ordermart.operators import groups
from ordermart.session import create_small_df
from tests.llm.corpora import with_conflicting_columns

TEMPLATE = ChatTemplate(opening="<", separator=":", closing=">")
PROMPT_TURNS = [(0, "system", "Be brief"), (1, "user", "2+2? 😀")]


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    return create_small_df(
        spark, rows[::-1], "conv_id long, turn long, role string, text string"
    )


def get_masked_texts(row, side):
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


@pytest.fixture(scope="module")
def examples(spark):
    correct_reply = (2, "assistant", "4 😀")
    wrong_reply = (2, "assistant", "5")
    follow_up_turns = [(3, "user", "Sure?"), (4, "assistant", "Yes")]
    pairs = {
        1: (
            [*PROMPT_TURNS, correct_reply, *follow_up_turns],
            [*PROMPT_TURNS, wrong_reply, *follow_up_turns],
        ),
        2: ([*PROMPT_TURNS, correct_reply], [*PROMPT_TURNS, correct_reply]),
        3: ([*PROMPT_TURNS, correct_reply], []),
        4: ([*PROMPT_TURNS, correct_reply], PROMPT_TURNS),
        5: ([correct_reply], [wrong_reply]),
        6: (
            [*PROMPT_TURNS, correct_reply],
            [*PROMPT_TURNS, (2, "assistant", "5><user:thanks")],
        ),
        7: (
            [*PROMPT_TURNS, *PROMPT_TURNS, correct_reply, correct_reply],
            [(n + 10, *rest) for n, *rest in [*PROMPT_TURNS, wrong_reply]],
        ),
        8: (
            [(0, None, None), (None, "assistant", "x" * 300_000)],
            [(0, None, ""), wrong_reply],
        ),
        None: (
            [*PROMPT_TURNS, correct_reply, wrong_reply],
            [*PROMPT_TURNS, correct_reply],
        ),
    }
    side_dfs = [
        create_turns_df(spark, {conv_id: pair[side] for conv_id, pair in pairs.items()})
        for side in (0, 1)
    ]
    input_dfs = [
        with_conflicting_columns(df, "side", "part", "prompt", "chosen")
        for df in side_dfs
    ]
    null_side_df = input_dfs[0].withColumn("side", lit(None))
    formatted_df = format_preferences(
        union_sides(*input_dfs).union(null_side_df), TEMPLATE
    )
    return {row.conv_id: row for row in formatted_df.collect()}


def test_prompt_ends_at_first_differing_turn(examples):
    row = examples[1]
    assert (row.shared_turns, row.prompt) == (2, "<system:Be brief><user:2+2? 😀>")
    assert row.chosen == "<assistant:4 😀><user:Sure?><assistant:Yes>"
    assert row.rejected == "<assistant:5><user:Sure?><assistant:Yes>"


def test_loss_mask_covers_only_replies_and_closing_markers(examples):
    assert get_masked_texts(examples[1], "chosen") == ["4 😀>", "Yes>"]
    assert get_masked_texts(examples[1], "rejected") == ["5>", "Yes>"]


def test_invalid_pairs_are_retained_and_flagged(examples):
    statuses = [examples[conv_id].status for conv_id in range(1, 7)]
    assert statuses == [
        "ok",
        "identical",
        "unpaired",
        "no_reply",
        "no_prompt",
        "imitated_marker",
    ]


def test_ignores_duplicate_rows_and_turn_number_offsets(examples):
    assert (examples[7].prompt, examples[7].chosen) == (
        examples[1].prompt,
        "<assistant:4 😀>",
    )


def test_nulls_ties_and_long_turns(examples):
    assert examples[8].prompt == "<unknown:>"
    assert get_masked_texts(examples[8], "chosen") == ["x" * 300_000 + ">"]
    assert (examples[None].shared_turns, examples[None].chosen) == (3, "<assistant:5>")


def test_splits_oversized_conversation_across_rows(spark, monkeypatch):
    chosen = [(n, ("user", "assistant")[n % 2], f"t{n}") for n in range(35)]
    rejected = [
        (n, role, "other" if n == 13 else text) for n, role, text in chosen[:31]
    ]
    turns_df = union_sides(
        create_turns_df(spark, {1: chosen, 2: PROMPT_TURNS}),
        create_turns_df(spark, {1: rejected, 2: PROMPT_TURNS}),
    )
    unsplit_row = format_preferences(turns_df).filter("conv_id = 1").first()

    monkeypatch.setattr(groups, "MAX_GROUP_ROWS", 10)
    *parts, short_conversation = (
        format_preferences(turns_df).orderBy("conv_id", "part").collect()
    )
    assert ([part.shared_turns for part in parts], short_conversation.conv_id) == (
        [10, 3, 0, 0],
        2,
    )
    for column in ("prompt", "chosen", "rejected"):
        assert "".join(part[column] for part in parts) == unsplit_row[column]
    assert [
        text for part in parts for text in get_masked_texts(part, "chosen")
    ] == get_masked_texts(unsplit_row, "chosen")


def test_empty_tables(spark):
    assert (
        format_preferences(
            union_sides(create_turns_df(spark, {}), create_turns_df(spark, {}))
        ).collect()
        == []
    )
