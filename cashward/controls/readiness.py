"""Checks that a book and its fiscal calendar are ready for a year-end close."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from cashward.functions.documents import is_unset
from cashward.functions.expressions import (
    date_literal,
    explode_matching_labels,
    named_columns,
)
from cashward.ledger import BOOK_KEY, YEAR_KEY, Ledger
from cashward.operators.accounts import with_accounts
from cashward.operators.fiscal import get_cash_basis_years, with_period_flag
from cashward.operators.policy import ACCOUNT_SETTINGS, audit_books, get_stored_policy
from cashward.operators.receipts import find_blocked_books
from cashward.plans.frames import union_by_name


def close_readiness(ledger: Ledger, as_of: date) -> DataFrame:
    """Count each book's close blockers. A book is ready if it has years due and no blockers."""
    configured_accounts = (
        get_stored_policy(ledger.settings)
        .selectExpr(
            *BOOK_KEY, f"explode(array({', '.join(ACCOUNT_SETTINGS)})) AS account_id"
        )
        .filter(f"NOT {is_unset('account_id')}")
    )
    due_years = get_cash_basis_years(ledger).filter(
        f"end_date <= {date_literal(as_of)} AND is_closed IS NOT TRUE"
    )
    findings = union_by_name(
        audit_books(ledger.settings, ledger.years).selectExpr(*BOOK_KEY, "passed"),
        with_accounts(configured_accounts, ledger.accounts, row_id="book_id"),
        find_blocked_books(ledger.items, ledger.receipts),
        with_period_flag(due_years, ledger.periods).selectExpr(*YEAR_KEY, "has_period"),
    )
    blocker_count = (
        "failed_checks + unusable_accounts + blocking_memos + years_without_periods"
    )
    return (
        findings.groupBy(*BOOK_KEY)
        .agg(
            *named_columns(
                is_known="count(passed) > 0",
                failed_checks="count_if(NOT passed)",
                unusable_accounts=f"{len(ACCOUNT_SETTINGS)} - count(account_id)",
                blocking_memos="coalesce(sum(blocking_memos), 0)",
                years_due="count(year_id)",
                years_without_periods="count(year_id) - count(has_period)",
            )
        )
        .filter("is_known")
        .selectExpr(
            "* EXCEPT (is_known)", f"years_due > 0 AND {blocker_count} = 0 AS ready"
        )
    )


def calendar_audit(years: DataFrame, periods: DataFrame) -> DataFrame:
    """Return one row per fiscal year and calendar issue.

    These issues would cause the adjustment to miss records, double-count them or fail.
    """
    period_ends = periods.groupBy(*YEAR_KEY).agg(
        *named_columns(
            last_end="max(end_date)", has_open_end="bool_or(end_date IS NULL)"
        )
    )
    prior_years_window = (
        "ORDER BY start_date RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    years_with_stats = years.selectExpr(
        "*",
        f"max(end_date) OVER (PARTITION BY book_id {prior_years_window}) AS covered_until",
        "count(*) OVER (PARTITION BY book_id, year(end_date)) AS years_on_counter",
    )
    problem_expr = explode_matching_labels(
        {
            "OVERLAP": "rival_end >= start_date",
            "GAP_BEFORE": "covered_until < start_date - 1",
            "SHARED_NUMBER": "years_on_counter > 1",
            "NO_PERIODS": "has_open_end IS NULL",
            "LAST_PERIOD_OFF": "has_open_end OR last_end != end_date",
        }
    )
    return (
        _with_max_other_end_date(years_with_stats)
        .join(period_ends, YEAR_KEY, "left")
        .selectExpr(*YEAR_KEY, f"{problem_expr} AS problem", "start_date", "end_date")
    )


def _with_max_other_end_date(years: DataFrame) -> DataFrame:
    """Add the latest end date among the book's other years that start by this year's end date.

    Uses a sweep line to avoid a self-join. Each year is added at its start event and evaluated at
    its end event. The two latest end dates are tracked because the latest may be the year's own.
    """
    preceding_window = (
        "OVER (PARTITION BY book_id ORDER BY day, at_end, year_id"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    second_end_candidate = (
        "if(at_end OR leader IS NULL, NULL, least(end_date, leader.end_date))"
    )
    return (
        years.selectExpr(
            "*", "stack(2, start_date, false, end_date, true) AS (day, at_end)"
        )
        .selectExpr(
            "*",
            f"max(if(at_end, NULL, struct(end_date, year_id))) {preceding_window} AS leader",
        )
        .selectExpr(
            "*", f"max({second_end_candidate}) {preceding_window} AS second_end"
        )
        .filter("at_end")
        .selectExpr(
            *years.columns,
            "if(leader.year_id = year_id, second_end, leader.end_date) AS rival_end",
        )
    )
