"""Tests for conversation repair against a reference implementation. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest

from blotter.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from blotter.llm.edit_search import (
    END,
    OPENING,
    EditSearch,
    border_states,
    crossing_of,
    join_crossings,
    plan_edits,
)
from blotter.schemas import create_local_df
from tests.llm.made_up import bag, with_clashing_columns
from tests.llm.plain_repair import find_best_repair, expected_report_row

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}


def rows_of(pattern: str) -> list[tuple]:
    texts = (
        "" if letter == "-" else f"Turn {turn}{'.' * letter.islower()}"
        for turn, letter in enumerate(pattern)
    )
    return [
        (turn, ROLES.get(letter.lower()), text)
        for turn, (letter, text) in enumerate(zip(pattern, texts))
    ]


def table(spark, conversations: dict):
    schema = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in conversations.items()
        for row in conv_rows
    ]
    random.Random(0).shuffle(rows)
    return with_clashing_columns(create_local_df(spark, schema, rows))


def make_edge_case_conversations() -> dict:
    rng = random.Random(1)

    def make_row(turn: int) -> tuple:
        role = rng.choice(
            [("user", "assistant")[turn % 2]] * 8
            + ["system", "user", "agent", "User", "", None]
        )
        edge_case_texts = [
            f"Why {turn}?\r\n ",
            f"Cut {turn}",
            "Yes!",
            "é.\xa0",
            " \t",
            "",
            None,
        ]
        text = rng.choice([f"Line {turn}."] * 6 + edge_case_texts)
        return rng.choice([turn] * 8 + [turn + 3, turn - 1, None]), role, text

    conversations = {
        conv_id: [make_row(turn) for turn in range(rng.randint(1, 12))]
        for conv_id in range(40)
    }
    return conversations | {
        None: [make_row(turn) for turn in range(9)],
        100: [make_row(turn) for turn in range(150)],
        101: [(1, "user", "Again.")] * 70,
        102: [(None, None, None)],
        103: [(0, "user", "word " * 100_000 + "?"), (5, "assistant", "Fine.")],
    }


def test_search_finds_lexicographically_first_min_cost_repair():
    patterns = [
        "".join(letters)
        for length in range(5)
        for letters in product("suaxUA-", repeat=length)
    ]
    for pattern in [*patterns, "Sua", "sSUaa", "uuuuu", "aaaaa"]:
        expected = find_best_repair(rows_of(pattern), exhaustive=len(pattern) < 4)
        assert EditSearch(pattern + END).cheapest() == expected[:2], pattern


@pytest.mark.parametrize(
    ("pattern", "cost", "audit"),
    [
        ("sua", 0, "KKK"),
        ("uu", 1, "KR"),
        ("u", 2, "D"),
        ("uaua-", 2, "KKKKD"),
        ("uua", 2, "DKK"),
        ("s", 2, "D"),
    ],
)
def test_search_matches_hand_computed_repairs(pattern, cost, audit):
    assert EditSearch(pattern + END).cheapest() == (cost, audit)


def test_segmented_search_matches_unsegmented_search():
    rng = random.Random(2)
    for _ in range(300):
        pattern, size = "".join(
            rng.choices("uuuaaasxUA-", k=rng.randint(1, 40))
        ), rng.randint(1, 6)
        segments = [
            pattern[start : start + size] for start in range(0, len(pattern), size)
        ]
        segments[-1] += END
        transitions, (cost, audit) = (
            list(map(crossing_of, segments)),
            EditSearch(pattern + END).cheapest(),
        )
        boundaries = border_states(transitions, OPENING, OPENING)
        assert (
            "".join(
                plan_edits(segment, *states)[1]
                for segment, states in zip(segments, boundaries)
            )
            == audit
        )
        assert join_crossings(transitions)[OPENING][OPENING][0] == cost


def test_search_handles_worst_case_max_length_segments():
    for pattern in (
        "u" * 256,
        "UA" * 128,
        "".join(random.Random(3).choices("suaxUA-", k=256)),
    ):
        assert (
            EditSearch(pattern + END).cheapest()
            == find_best_repair(rows_of(pattern))[:2]
        )


@pytest.mark.parametrize("segment_rows", [5, 256])
def test_report_matches_reference_for_any_segment_size(
    spark, at_any_size, segment_rows
):
    conversations = make_edge_case_conversations()
    report = build_repair_report(
        repair_conversations(table(spark, conversations), segment_rows)
    )
    assert bag(report) == Counter(
        expected_report_row(*conversation) for conversation in conversations.items()
    )


def test_repaired_turns_match_reference_messages_in_order(spark):
    conversations = make_edge_case_conversations()
    segments = repair_conversations(table(spark, conversations))
    assert segments.filter("conv_id = 100").count() == 3
    assert bag(explode_repaired_turns(segments)) == Counter(
        (conv_id, turn, *message)
        for conv_id, rows in conversations.items()
        for turn, message in enumerate(find_best_repair(rows)[2])
    )


def test_expected_conversation_without_rows_is_reported_as_empty(spark):
    empty_df = repair_conversations(table(spark, {}))
    assert (
        build_repair_report(empty_df).count()
        == explode_repaired_turns(empty_df).count()
        == 0
    )
    expected = table(spark, {7: rows_of("ua"), None: rows_of("u")})
    assert bag(build_repair_report(empty_df, expected)) == Counter(
        [expected_report_row(7, []), expected_report_row(None, [])]
    )
