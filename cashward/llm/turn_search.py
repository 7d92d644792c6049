"""Depth-first branch-and-bound search for the cheapest edits that make conversation roles alternate.

A valid conversation is either empty, or an optional system turn followed by user/assistant turn
pairs. An *audit* is the edit script, with one letter per edit: Delete, Insert, Keep or Rerole.
Ties between repairs of equal cost go to the lexicographically smallest audit.

The search runs over a sequence of *steps*, each listing the transitions out of every state. A step
represents either a single turn or a segment of turns already solved for every pair of start and
end states.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# Maps each state to the expected role and the state that follows it.
_EXPECTED_TURN = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}

# Maps each state to the number of turns still needed to complete a valid conversation.
_MISSING_TURN_COUNTS = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}

# Each turn is encoded as one character: its role's initial ("o" for other roles), uppercased if
# its text is truncated. Turns that must be deleted use this code instead.
UNUSABLE_CODE = "-"


class Transition(NamedTuple):
    """A sequence of edits with its cost and resulting state."""

    cost: int
    audit: str
    state: int


Step = Sequence[Sequence[Transition]]


class RepairPath(NamedTuple):
    """A complete path through the steps, with the state after each. Better paths sort first."""

    cost: int
    audit: str
    states: tuple[int, ...]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus the penalty for retaining a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit has a positive cost, and the surcharge is not negative."
            )

    def endings(self, state: int | None = None) -> dict[int, Transition]:
        """Return the final transition for each allowed end state.

        If ``state`` is given, the search must end there. Otherwise it may end in any state by
        inserting the missing turns.
        """
        if state is not None:
            return {state: Transition(0, "", state)}
        return {
            end_state: Transition(n * self.insert, "I" * n, end_state)
            for end_state, n in _MISSING_TURN_COUNTS.items()
        }


def search(
    steps: Sequence[Step], start_state: int, endings: Mapping[int, Transition]
) -> RepairPath | None:
    """Return the best repair from ``start_state`` to one of ``endings``, or None if none exists.

    Prefixes are popped from the stack in audit order. A prefix that reaches a node at no lower cost
    than an earlier one is therefore dominated, so only the minimum cost per node is stored. The
    incumbent is proven optimal once the stack is empty.
    """
    bounds = compute_suffix_bounds(steps, endings)
    if bounds[0][start_state] == math.inf:
        return None
    incumbent = _find_greedy_repair(steps, start_state, endings, bounds)
    min_costs = [[math.inf] * len(STATES) for _ in bounds]
    path: list[Transition] = []
    stack = [(0, 0, Transition(0, "", start_state))]
    while stack:
        depth, cost, transition = stack.pop()
        if (
            cost + bounds[depth][transition.state] > incumbent.cost
            or cost >= min_costs[depth][transition.state]
        ):
            continue
        min_costs[depth][transition.state] = cost
        path[depth:] = [transition]
        if depth == len(steps):
            incumbent = min(
                incumbent, _complete_path(path[1:], endings[transition.state])
            )
        else:
            successors = reversed(steps[depth][transition.state])
            stack.extend(
                (depth + 1, cost + successor.cost, successor)
                for successor in successors
            )
    return incumbent


def compute_suffix_bounds(
    steps: Sequence[Step], endings: Mapping[int, Transition]
) -> list[list[float]]:
    """Return a lower bound on the remaining cost per depth and state, ignoring ending costs."""
    bounds = [[0 if state in endings else math.inf for state in STATES]]
    for step in reversed(steps):
        next_bounds = bounds[-1]
        costs_by_state = (
            [t.cost + next_bounds[t.state] for t in transitions] for transitions in step
        )
        bounds.append([min(costs, default=math.inf) for costs in costs_by_state])
    return bounds[::-1]


@cache
def turn_step(code: str, costs: EditCosts) -> Step:
    """Return the transitions for one turn: any insertions before it, followed by its own edit."""
    return tuple(
        _select_best_per_state(_generate_turn_transitions(code, state, costs))
        for state in STATES
    )


def build_segment_step(codes: str, costs: EditCosts) -> Step:
    """Return the best transition over a segment of turns from each state to each reachable one."""
    steps = [turn_step(code, costs) for code in codes]

    def generate_transitions(start_state: int) -> Iterator[Transition]:
        for end_state in STATES:
            if repair := search(steps, start_state, costs.endings(end_state)):
                yield Transition(repair.cost, repair.audit, end_state)

    return tuple(
        _select_best_per_state(generate_transitions(start_state))
        for start_state in STATES
    )


def apply_turn_edits(
    codes: str, audit: str, state: int
) -> list[tuple[int | None, str | None]]:
    """Apply ``audit`` and return an (index in ``codes``, new role) pair for each output turn.

    The index is None for inserted turns, and the role is None for turns kept unchanged.
    """
    turns = []
    source_indices = iter(range(len(codes)))
    for edit in audit:
        source_index = None if edit == "I" else next(source_indices)
        if edit == "K":
            turns.append((source_index, None))
            state = _get_state_after_keep(codes[source_index], state)
        elif edit != "D":
            role, state = _EXPECTED_TURN[state]
            turns.append((source_index, role))
    return turns


def _generate_turn_transitions(
    code: str, state: int, costs: EditCosts
) -> Iterator[Transition]:
    truncation_penalty = costs.truncated if code.isupper() else 0
    # A third insertion would only return to the state reached after the first.
    for num_inserted in range(3):
        insert_cost = num_inserted * costs.insert
        audit = "I" * num_inserted
        next_state = _EXPECTED_TURN[state][1]
        yield Transition(insert_cost + costs.delete, f"{audit}D", state)
        if code != UNUSABLE_CODE:
            yield Transition(
                insert_cost + costs.rerole + truncation_penalty, f"{audit}R", next_state
            )
        if (state_after_keep := _get_state_after_keep(code, state)) is not None:
            yield Transition(
                insert_cost + truncation_penalty, f"{audit}K", state_after_keep
            )
        state = next_state


def _get_state_after_keep(code: str, state: int) -> int | None:
    expected_role, next_state = _EXPECTED_TURN[state]
    if code.lower() == expected_role[0]:
        return next_state
    return AFTER_SYSTEM if code.lower() == "s" and state == START else None


def _select_best_per_state(transitions: Iterator[Transition]) -> tuple[Transition, ...]:
    """Return the best transition into each state, sorted by audit."""
    best_by_state = {t.state: t for t in sorted(transitions, reverse=True)}
    return tuple(sorted(best_by_state.values(), key=lambda t: t.audit))


def _find_greedy_repair(
    steps: Sequence[Step],
    state: int,
    endings: Mapping[int, Transition],
    bounds: list[list[float]],
) -> RepairPath:
    """Build the initial incumbent by taking the transition with the lowest bound at each step."""
    path = []
    for step, next_bounds in zip(steps, bounds[1:]):
        path.append(min(step[state], key=lambda t: t.cost + next_bounds[t.state]))
        state = path[-1].state
    return _complete_path(path, endings[state])


def _complete_path(path: list[Transition], ending: Transition) -> RepairPath:
    transitions = [*path, ending]
    return RepairPath(
        sum(t.cost for t in transitions),
        "".join(t.audit for t in transitions),
        tuple(t.state for t in path),
    )
