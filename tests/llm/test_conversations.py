"""Test that branch-and-bound repair matches exhaustive search. All turns are synthetic."""

from __future__ import annotations

from collections import defaultdict
from itertools import product
from random import Random

import pytest

from cashward.llm.conversations import repair_conversations, summarise_repairs
from cashward.llm.queries import repair_digests
from cashward.llm.turn_search import START, UNUSABLE_CODE, EditCosts, search, turn_step
from tests.llm import brute_force
from tests.llm.corpora import frame, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def find_min_cost_repair(codes: str, costs: EditCosts = EditCosts()) -> tuple[int, str]:
    return search([turn_step(code, costs) for code in codes], START, costs.endings())[
        :2
    ]


def random_turns(conv_id: int | None, count: int) -> list[tuple]:
    rng, rows = Random(f"{conv_id}"), []
    for turn in range(count):
        role = rng.choice(
            [("user", "assistant")[turn % 2]] * 6 + ["user", "system", "tool"]
        )
        text = rng.choice(
            [f"Line {turn}."] * 6 + [f"Cut {turn}", "Again?\v", " \t\f", None]
        )
        rows.append((conv_id, turn + rng.choice([0, 0, 0, 1]), role, text))
    return rows


def assert_matches_brute_force(turns_df, rows, **options):
    by_conversation = defaultdict(list)
    for conv_id, *fields in rows:
        by_conversation[conv_id].append(tuple(fields))
    actual = summarise_repairs(repair_conversations(turns_df, **options)).collect()
    assert len(actual) == len(by_conversation)
    assert {row[0]: row[1:] for row in actual} == {
        conv_id: brute_force.conversation_report(turns)
        for conv_id, turns in by_conversation.items()
    }


def test_short_conversations_get_min_cost_repair():
    code_sequences = [
        "".join(c) for length in range(4) for c in product("suaoSUAO-", repeat=length)
    ]
    for codes in code_sequences[:91] + Random(0).sample(code_sequences[91:], 60):
        faults = [
            "blank" if c == UNUSABLE_CODE else "truncated" if c.isupper() else None
            for c in codes
        ]
        assert find_min_cost_repair(codes) == min(
            brute_force.enumerate_repairs(codes.lower(), faults)
        )


def test_breaks_ties_by_lexicographic_audit_order():
    assert find_min_cost_repair("uua") == (3, "KIKK")
    assert find_min_cost_repair("so") == (6, "KIR")
    assert find_min_cost_repair("uu") == (3, "KR")
    assert find_min_cost_repair("uu", EditCosts(rerole=9)) == (6, "KIKI")


def test_search_is_iterative_and_runs_in_linear_time():
    assert find_min_cost_repair("uua" * 5000) == (15_000, "KIKK" * 5000)
    assert find_min_cost_repair("uua" * 5000 + "u")[0] == 15_003


def test_repair_matches_hand_computed_example(spark):
    transcript = [
        "system:Be brief.",
        "user:Hi.",
        "user:Hi.",
        "user:Hello!",
        "user:And",
        "tool: ",
    ]
    rows = [(1, 2 * i, *line.split(":")) for i, line in enumerate(transcript)]
    row = repair_conversations(frame(spark, rows, TURN_SCHEMA)).first()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (
        5,
        1,
        1,
        1,
        4,
    )
    assert (row.cost, row.audit) == (15, "KKDRDD")
    expected_messages = [
        ("system", "Be brief.", 0),
        ("user", "Hi.", 2),
        ("assistant", "Hello!", 6),
    ]
    assert row.messages == expected_messages


@pytest.mark.parametrize("stretch_turns", [1, 4, 1024])
def test_result_is_independent_of_segment_size(spark, stretch_turns):
    rows = [
        row for conv_id in range(300) for row in random_turns(conv_id, 1 + conv_id % 14)
    ]
    Random(0).shuffle(rows)
    assert_matches_brute_force(
        frame(spark, rows, TURN_SCHEMA), rows, stretch_turns=stretch_turns
    )


def test_splits_skewed_conversation(spark_at_scale):
    rows = random_turns(1, 600) + random_turns(None, 40) + random_turns(2, 3)
    assert_matches_brute_force(
        frame(spark_at_scale, rows, TURN_SCHEMA), rows, stretch_turns=16
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, None),
        (None, 1, "user", "No id."),
        (1, None, "user", "No turn."),
    ]
    rows += [(2, 0, "user", "Same.")] * 3 + [
        (2, 0, "assistant", "Same."),
        (2, None, None, "Who?"),
    ]
    rows += [
        (3, -5, "", "No role."),
        (3, 7, "agent", "é" * 500_000 + "!"),
        (3, 9, "User", ""),
    ]
    rows += [
        (4, 0, None, "Twice."),
        (4, 1, None, "Twice."),
        (5, 0, "user", "Wide space. "),
    ]
    turns_df = with_conflicting_columns(
        frame(spark, rows, TURN_SCHEMA), "seen", "said", "length", "cost"
    )
    assert_matches_brute_force(turns_df, rows)


def test_gap_count_is_null_on_long_overflow(spark):
    rows = [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")]
    row = summarise_repairs(
        repair_conversations(frame(spark, rows, TURN_SCHEMA))
    ).first()
    assert (row.gaps, row.audit) == (None, "KK")


def test_handles_empty_input_and_conversation_without_turns(spark):
    empty_df = frame(spark, [], TURN_SCHEMA)
    assert repair_conversations(empty_df).collect() == []
    [row] = repair_digests(
        empty_df, frame(spark, [(7,), (7,)], "conv_id long")
    ).collect()
    assert row == (7, *brute_force.conversation_report([]))
