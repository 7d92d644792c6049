"""Fault detection and minimum-cost structural repair for chat conversations.

Spark orders the turns and flags their faults. The search (see ``turn_search``) receives a
one-character code per turn and never reads the text. Each conversation is split into *segments*
of bounded length (the ``stretch`` column), and nearly all fit in one. The segments of a longer
conversation are searched in parallel for every pair of entry and exit states, and a second search
over those results selects the states at the segment boundaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cashward.llm.frames import PassthroughColumns, store
from cashward.llm.tasks import map_column, map_partitions
from cashward.llm.turn_search import (
    START,
    UNUSABLE_CODE,
    EditCosts,
    Transition,
    apply_turn_edits,
    search,
    build_segment_step,
    turn_step,
)
from cashward.plans.running import (
    group_sum,
    find_skewed_groups,
    in_windows,
    previous_non_null,
    running_sum,
    with_running,
)

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_SEGMENT_KEY = ["conversation", "stretch"]

_LAST_NON_SPACE_CHAR = (
    r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM coalesce(text, '')), 1)"
)
_FAULT_EXPR = f"""CASE
    WHEN {_LAST_NON_SPACE_CHAR} = '' THEN 'blank'
    WHEN seen > 1 THEN 'duplicate'
    WHEN {_LAST_NON_SPACE_CHAR} NOT IN ('.', '!', '?') THEN 'truncated'
END"""
_ROLE_INITIAL = "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
_TURN_CODE = f"""CASE
    WHEN fault IS NULL THEN {_ROLE_INITIAL}
    WHEN fault = 'truncated' THEN upper({_ROLE_INITIAL})
    ELSE '{UNUSABLE_CODE}'
END"""

_MOVE_TYPE = pa.struct(
    [("cost", pa.int64()), ("audit", pa.string()), ("state", pa.int32())]
)
_STEP_TYPE = pa.list_(pa.list_(_MOVE_TYPE))
_BOUNDARY_STATES_TYPE = pa.list_(
    pa.struct([("enters", pa.int32()), ("leaves", pa.int32())])
)
_EDIT_TYPE = pa.struct([("source", pa.int32()), ("role", pa.string())])
_REPAIR_TYPE = pa.struct(
    [("cost", pa.int64()), ("audit", pa.string()), ("edits", pa.list_(_EDIT_TYPE))]
)


def diagnose_turns(turns: DataFrame) -> DataFrame:
    """Annotate each row of ``conv_id``, ``turn``, ``role`` and ``text`` with its faults.

    Adds a 0-based ``position``, the conversation ``length``, the count of turn numbers ``skipped``
    before the row, whether the role transition ``is_illegal``, and the first matching ``fault``:
    ``blank``, ``duplicate`` (of an earlier role and text) or ``truncated`` (not ending in ``.``,
    ``!`` or ``?``). Roles are identified by their first letter.

    Turns are ordered by number, then role, then text, nulls first. A null text is blank, a null
    role is unknown, and rows with a null id form one conversation. The later of two identical rows
    is flagged as a duplicate. Other columns are ignored.
    """
    df = PassthroughColumns(turns, "conv_id", "turn", "role", "text").rows.selectExpr(
        "struct(conv_id) AS conversation",
        "bigint(turn) AS turn",
        "string(role) AS role",
        "string(text) AS text",
    )
    # Unless a conversation is too long for a task, all windows can share one shuffle.
    is_skewed = find_skewed_groups(df, ["conversation"], ["turn", "text"]) is not None
    apply_windows = with_running if is_skewed else in_windows
    df = df if is_skewed else df.repartition("conversation")
    keyed = df.selectExpr("*", "struct(role, sha2(text, 256)) AS said")
    counted = apply_windows(
        keyed, ["conversation", "said"], ["turn"], seen=running_sum("1")
    )
    numbered = apply_windows(
        store(counted) if is_skewed else counted,
        ["conversation"],
        ["turn", "role", "text", "seen"],
        number=running_sum("1"),
        length=group_sum("1"),
        turn_before=previous_non_null("turn"),
        initial_before=previous_non_null(_ROLE_INITIAL),
    )
    return numbered.selectExpr(
        "conversation",
        "conversation.conv_id",
        "turn",
        "role",
        "text",
        "number - 1 AS position",
        "length",
        "greatest(CAST(turn AS decimal(20, 0)) - turn_before - 1, 0) AS skipped",
        f"(initial_before || {_ROLE_INITIAL} NOT IN ('su', 'ua', 'au')) IS TRUE AS is_illegal",
        f"{_FAULT_EXPR} AS fault",
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), stretch_turns: int = 1024
) -> DataFrame:
    """Repair every conversation, returning one row per ``conv_id`` and segment.

    ``stretch`` is the segment index and ``stretches`` the segment count. ``messages`` holds the
    repaired ``role`` and ``text`` and the original ``turn``; an inserted message has empty text and
    a null ``turn``. Blank and duplicate turns are always deleted. ``audit`` encodes the edits and
    ``COUNT_COLUMNS`` lists the remaining columns. Ties go to the audit that sorts first, and
    ``stretch_turns`` only limits the row size.

    Nulls, ties, duplicate rows and other columns are handled as in ``diagnose_turns``. Texts are
    never truncated, and an empty input returns an empty result.
    """
    message_expr = "struct(position, turn, role, text)"
    segments = store(
        diagnose_turns(turns)
        .groupBy("conversation", F.expr(f"position DIV {stretch_turns} AS stretch"))
        .agg(
            F.expr(f"(max(length) - 1) DIV {stretch_turns} + 1 AS stretches"),
            F.expr("sum(skipped) AS gaps"),
            *(
                F.expr(f"count_if(fault = '{fault}') AS {fault}")
                for fault in FAULT_TYPES
            ),
            F.expr("count_if(is_illegal) AS illegal"),
            F.expr(f"listagg({_TURN_CODE}) WITHIN GROUP (ORDER BY position) AS codes"),
            F.expr(f"sort_array(collect_list({message_expr})) AS given"),
        )
    )
    single_segment = segments.where("stretches = 1")
    multi_segment = segments.where("stretches > 1")
    with_states = single_segment.selectExpr(
        "*", f"{START} AS enters", "int(NULL) AS leaves"
    )
    if not multi_segment.isEmpty():
        with_states = with_states.unionByName(
            multi_segment.join(
                _compute_boundary_states(multi_segment, costs), _SEGMENT_KEY
            )
        )
    repair_col = _map_with_costs(
        F.struct("codes", "enters", "leaves"), _repair_segment, _REPAIR_TYPE, costs
    )
    messages_expr = """transform(edits, edit -> struct(
        coalesce(edit.role, get(given, edit.source).role) AS role,
        coalesce(get(given, edit.source).text, '') AS text,
        get(given, edit.source).turn AS turn
    )) AS messages"""
    return (
        with_states.withColumn("repair", repair_col)
        .select("*", "repair.*")
        .selectExpr(
            "conversation.conv_id",
            "stretch",
            "stretches",
            *COUNT_COLUMNS,
            "audit",
            messages_expr,
        )
    )


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """Return each conversation's ``COUNT_COLUMNS``, full ``audit`` and ``repaired_sha256``.

    The digest covers the ``role:text`` lines. It cannot be merged from partial results, so the
    segments of a long conversation are hashed sequentially. A count that overflows a long is null.
    """
    lines_expr = r"array_join(transform(messages, m -> m.role || ':' || m.text), '\n')"
    segments = repaired.selectExpr(
        "* EXCEPT (messages)",
        f"if(stretches = 1, NULL, {lines_expr}) AS lines",
        f"if(stretches = 1, sha2({lines_expr}, 256), NULL) AS digest",
    )
    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "stretch")
    return (
        map_partitions(ordered, _fill_digests, segments.drop("lines").schema.toDDL())
        .groupBy("conv_id")
        .agg(
            *(
                F.expr(f"try_cast(sum({name}) AS long) AS {name}")
                for name in COUNT_COLUMNS
            ),
            F.expr("listagg(audit) WITHIN GROUP (ORDER BY stretch) AS audit"),
            F.max("digest").alias("repaired_sha256"),
        )
    )


def _compute_boundary_states(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each segment's entry state (``enters``) and exit state (``leaves``, null if last)."""
    collapsed = segments.select(
        *_SEGMENT_KEY,
        _map_with_costs(F.col("codes"), _collapse_segment, _STEP_TYPE, costs),
    )
    steps = F.expr("sort_array(collect_list(struct(stretch, step))).step AS steps")
    conversation_steps = (
        collapsed.toDF(*_SEGMENT_KEY, "step").groupBy("conversation").agg(steps)
    )
    boundary_states = F.posexplode(
        _map_with_costs(F.col("steps"), _chain_segments, _BOUNDARY_STATES_TYPE, costs)
    )
    return conversation_steps.select("conversation", boundary_states).selectExpr(
        "conversation", "bigint(pos) AS stretch", "col.*"
    )


def _map_with_costs(
    column: Column, func: Callable, return_type: pa.DataType, costs: EditCosts
) -> Column:
    def apply_to_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            [func(value, costs) for value in values.to_pylist()], return_type
        )

    return map_column(
        column, apply_to_batch, from_arrow_type(return_type).simpleString()
    )


def _collapse_segment(codes: str, costs: EditCosts) -> list[list[Transition]]:
    """Collapse a segment into one step. Only audit order matters, so each becomes a rank digit."""
    return [
        [
            transition._replace(audit=str(rank))
            for rank, transition in enumerate(transitions)
        ]
        for transitions in build_segment_step(codes, costs)
    ]


def _chain_segments(crossings: list, costs: EditCosts) -> list[tuple[int, int | None]]:
    steps = [
        [[Transition(**fields) for fields in transitions] for transitions in step]
        for step in crossings
    ]
    boundary_states = search(steps, START, costs.endings()).states[:-1]
    return list(zip([START, *boundary_states], [*boundary_states, None]))


def _repair_segment(stretch: dict, costs: EditCosts) -> tuple[int, str, list]:
    cost, audit = _find_min_cost_repair(costs, **stretch)
    return cost, audit, apply_turn_edits(stretch["codes"], audit, stretch["enters"])


@lru_cache(maxsize=8192)
def _find_min_cost_repair(
    costs: EditCosts, codes: str, enters: int, leaves: int | None
) -> tuple[int, str]:
    """Return the minimum cost and its audit. Cached, as most conversations share a few patterns."""
    return search(
        [turn_step(code, costs) for code in codes], enters, costs.endings(leaves)
    )[:2]


def _fill_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set ``digest`` on the last segment of each multi-segment conversation."""
    hasher, separator = hashlib.sha256(), b""
    for batch in batches:
        digests = batch["digest"].to_pylist()
        for i in pc.indices_nonzero(batch["lines"].is_valid()).to_pylist():
            if lines := batch["lines"][i].as_py():
                hasher.update(separator + lines.encode())
                separator = b"\n"
            if batch["stretch"][i].as_py() + 1 == batch["stretches"][i].as_py():
                digests[i] = hasher.hexdigest()
                hasher, separator = hashlib.sha256(), b""
        output_batch = batch.drop_columns(["lines", "digest"])
        yield output_batch.append_column("digest", pa.array(digests, pa.string()))
