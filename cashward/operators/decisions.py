"""Determine the outcome of adjusting, closing, reversing or reopening fiscal years in bulk.

Each ``decide_*`` function returns one row per target with a ``status``, so a year that cannot
be processed is reported without blocking the others. ``targets`` has ``book_id`` and ``year_id``;
None selects every year in the ledger.

``is_closed`` and ``closed_after`` give the year's state before and after. A CREATED row includes
its ``entry``, a REVERSED row includes the ``reversed_sequence``, and both have a ``doc_number``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashward.functions.expressions import first_matching_label
from cashward.ledger import BOOK_KEY, YEAR_KEY, Ledger
from cashward.operators.components import compute_year_amounts
from cashward.operators.fiscal import with_period_flag
from cashward.operators.journal import ENTRY_STRUCT, LINE_COUNT, MISSING_ACCOUNT_COUNT
from cashward.operators.numbering import (
    IS_ACTIVE,
    NEXT_DOC_NUMBER,
    TOP_DOC_NUMBER,
    with_counters,
)
from cashward.operators.policy import get_stored_policy, join_year_policies
from cashward.operators.receipts import find_blocked_books
from cashward.plans.scratch import persist_for_reuse

IS_POSTING_STATUS = "(status IN ('CREATED', 'REVERSED'))"

# Rules are evaluated in order; the first matching condition determines the status.
_UNKNOWN_YEAR_RULES = {"UNKNOWN_YEAR": "is_eligible IS NULL"}
_ADJUST_RULES = {
    "NOT_ELIGIBLE": "is_eligible IS NOT TRUE",
    "BLOCKED": "blocking_memos > 0",
    "NO_ADJUSTMENT": f"{LINE_COUNT} = 0",
    "PERIOD_ERROR": "is_closed OR has_period IS NULL",
    "ACCOUNT_ERROR": f"{MISSING_ACCOUNT_COUNT} > 0",
}
_REVERSE_RULES = {
    "NOT_ELIGIBLE": "is_eligible IS NOT TRUE",
    "NOTHING_TO_REVERSE": "NOT is_active",
    "PERIOD_ERROR": "is_closed OR has_period IS NULL",
}
_CLOSE_RULES = _UNKNOWN_YEAR_RULES | {"ALREADY_CLOSED": "is_closed"} | _ADJUST_RULES
# Reopening clears the closed flag before reversing, so only a missing period is a period error.
_REOPEN_RULES = (
    _UNKNOWN_YEAR_RULES
    | {"ALREADY_OPEN": "is_closed IS NOT TRUE"}
    | _REVERSE_RULES
    | {"PERIOD_ERROR": "has_period IS NULL"}
)

CLOSE_STATUS = first_matching_label(_CLOSE_RULES, otherwise="CREATED")
REOPEN_STATUS = first_matching_label(_REOPEN_RULES, otherwise="REVERSED")


def closed_after_close(status_expr: str) -> str:
    """Return SQL for whether a year is closed after a close; null for an unknown year.

    A year closes unless a required entry could not be posted.
    """
    closed_statuses = "'CREATED', 'NOT_ELIGIBLE', 'NO_ADJUSTMENT', 'ALREADY_CLOSED'"
    return f"if({status_expr} = 'UNKNOWN_YEAR', NULL, {status_expr} IN ({closed_statuses}))"


def closed_after_reopen(status_expr: str) -> str:
    """Return SQL for whether a year is still closed after a reopen; null for an unknown year.

    A year reopens unless it has an active entry that could not be reversed.
    """
    return f"if({status_expr} = 'UNKNOWN_YEAR', NULL, {status_expr} IN ('PERIOD_ERROR', 'NUMBER_CONFLICT'))"


def decide_adjustments(ledger: Ledger, targets: DataFrame | None = None) -> DataFrame:
    """Decide which years get an adjustment entry. An earlier entry does not prevent another."""
    status_expr = first_matching_label(_ADJUST_RULES, otherwise="CREATED")
    return _decide_entries(
        ledger, resolve_target_years(ledger, targets), "true", status_expr, "is_closed"
    )


def decide_closes(ledger: Ledger, targets: DataFrame | None = None) -> DataFrame:
    """Decide which years close, and which of them get an adjustment entry first."""
    years = resolve_target_years(ledger, targets)
    is_open = "is_closed IS NOT TRUE"
    return _decide_entries(
        ledger, years, is_open, CLOSE_STATUS, closed_after_close("status")
    )


def decide_reversals(ledger: Ledger, targets: DataFrame | None = None) -> DataFrame:
    """Decide which open years have their active entry reversed."""
    status_expr = first_matching_label(_REVERSE_RULES, otherwise="REVERSED")
    return _decide_reversals(
        ledger, resolve_target_years(ledger, targets), status_expr, "is_closed"
    )


def decide_reopenings(ledger: Ledger, targets: DataFrame | None = None) -> DataFrame:
    """Decide which years reopen, and which of them have their active entry reversed."""
    years = resolve_target_years(ledger, targets)
    return _decide_reversals(
        ledger, years, REOPEN_STATUS, closed_after_reopen("status")
    )


def resolve_target_years(ledger: Ledger, targets: DataFrame | None) -> DataFrame:
    """Return each distinct target with its dates, closed flag and policy (null for unknown years)."""
    years = join_year_policies(ledger.years, get_stored_policy(ledger.settings))
    if targets is None:
        return years
    target_keys = targets.selectExpr(
        *(f"bigint({key}) AS {key}" for key in YEAR_KEY)
    ).distinct()
    return target_keys.join(years, YEAR_KEY, "left")


def with_document_totals(
    years: DataFrame, ledger: Ledger, year_filter: str = "is_eligible"
) -> DataFrame:
    """Add the four amounts, ``has_period`` and ``blocking_memos``, none of which any job modifies.

    Documents are summed only for years that match ``year_filter``.
    """
    spans = years.filter(year_filter).selectExpr(*YEAR_KEY, "start_date", "end_date")
    return (
        with_period_flag(years, ledger.periods)
        .join(
            compute_year_amounts(ledger.items, ledger.applications, spans),
            YEAR_KEY,
            "left",
        )
        .join(find_blocked_books(ledger.items, ledger.receipts), BOOK_KEY, "left")
    )


def with_entries(years_with_totals: DataFrame, gl_lines: DataFrame) -> DataFrame:
    """Add the remaining adjustment inputs: each year's counter and its ``entry`` struct."""
    return with_counters(years_with_totals, gl_lines).selectExpr(
        "*", f"{ENTRY_STRUCT} AS entry"
    )


def _decide_entries(
    ledger: Ledger,
    years: DataFrame,
    year_filter: str,
    status_expr: str,
    closed_after_expr: str,
) -> DataFrame:
    years_with_totals = with_document_totals(
        persist_for_reuse(years), ledger, f"is_eligible AND {year_filter}"
    )
    years_with_entries = with_entries(years_with_totals, ledger.gl_lines)
    return _finalize_decisions(
        years_with_entries,
        status_expr,
        closed_after_expr,
        doc_number=NEXT_DOC_NUMBER,
        entry="entry",
    )


def _decide_reversals(
    ledger: Ledger, years: DataFrame, status_expr: str, closed_after_expr: str
) -> DataFrame:
    years_with_counters = with_counters(
        with_period_flag(years, ledger.periods), ledger.gl_lines
    )
    return _finalize_decisions(
        years_with_counters.selectExpr("*", f"{IS_ACTIVE} AS is_active"),
        status_expr,
        closed_after_expr,
        doc_number=TOP_DOC_NUMBER,
        reversed_sequence="top_sequence",
    )


def _finalize_decisions(
    years: DataFrame, status_expr: str, closed_after_expr: str, **posting_cols: str
) -> DataFrame:
    """Assign each year its final status and populate ``posting_cols`` for years that post.

    If several years sharing a counter would post together, the result would depend on their
    order, so they all get NUMBER_CONFLICT and none of them posts.
    """
    posting_count = (
        f"count_if({IS_POSTING_STATUS}) OVER (PARTITION BY book_id, end_year)"
    )
    final_status = (
        f"if({IS_POSTING_STATUS} AND {posting_count} > 1, 'NUMBER_CONFLICT', status)"
    )
    return (
        years.selectExpr("*", f"{status_expr} AS status")
        .selectExpr("* EXCEPT (status)", f"{final_status} AS status")
        .selectExpr(
            *YEAR_KEY,
            "start_date",
            "end_date",
            "status",
            "is_closed",
            f"{closed_after_expr} AS closed_after",
            *(
                f"if({IS_POSTING_STATUS}, {expr}, NULL) AS {name}"
                for name, expr in posting_cols.items()
            ),
        )
    )
