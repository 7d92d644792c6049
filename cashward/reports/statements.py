"""Income, balance and general ledger reports comparing the accrual and cash bases."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashward.functions.documents import IS_INCOME_ACCOUNT
from cashward.functions.entry_numbers import IS_ADJUSTMENT
from cashward.functions.expressions import named_columns
from cashward.functions.money import cast_money, total
from cashward.ledger import BOOK_KEY, YEAR_KEY, Ledger
from cashward.operators.accounts import with_accounts
from cashward.operators.components import (
    COMPONENT_TOTALS,
    INCOME_EFFECT,
    OPEN_TOTAL,
    SETTLED_TOTAL,
    build_audit_trail,
)
from cashward.operators.fiscal import (
    explode_sides,
    get_cash_basis_years,
    join_to_date_spans,
)
from cashward.plans.frames import union_by_name
from cashward.plans.running import running_sum, with_running

_MIN_DATE_SQL = f"date_from_unix_date({-(2**31)})"


def accrual_to_cash_income(ledger: Ledger) -> DataFrame:
    """Reconcile each year's revenue and expense from the accrual to the cash basis.

    The accrual figures exclude posted adjustments, so posting one does not change the report.
    """
    years = get_cash_basis_years(ledger)
    income_lines = with_accounts(
        ledger.gl_lines.filter(f"NOT {IS_ADJUSTMENT}"),
        ledger.accounts.filter(IS_INCOME_ACCOUNT),
    )
    lines_by_year = join_to_date_spans(income_lines, years, "dist_date", "line_id")
    audit_trail = build_audit_trail(ledger.items, ledger.applications, years)
    totals = named_columns(
        accrual_revenue=total("amount", "account_type = 'R'"),
        accrual_expense=total("-amount", "account_type = 'E'"),
        **COMPONENT_TOTALS,
    )
    return (
        union_by_name(
            years.selectExpr(*YEAR_KEY),
            lines_by_year.selectExpr(*YEAR_KEY, "account_type", "amount"),
            audit_trail.selectExpr(*YEAR_KEY, "component", "amount"),
        )
        .groupBy(*YEAR_KEY)
        .agg(*totals)
        .selectExpr(
            *YEAR_KEY,
            "accrual_revenue",
            "ar_open",
            "ar_settled",
            "accrual_revenue - ar_open + ar_settled AS cash_revenue",
            "accrual_expense",
            "ap_open",
            "ap_settled",
            "accrual_expense - ap_open + ap_settled AS cash_expense",
            "cash_revenue - cash_expense AS cash_income",
        )
    )


def period_cash_adjustment(ledger: Ledger) -> DataFrame:
    """Return the four adjustment components and income effect per period of each cash-basis year."""
    period_key = [*BOOK_KEY, "period_id", "year_id"]
    periods = (
        ledger.periods.filter("start_date IS NOT NULL AND end_date IS NOT NULL")
        .join(get_cash_basis_years(ledger), YEAR_KEY, "left_semi")
        .selectExpr(*period_key, "start_date", "end_date")
    )
    audit_trail = build_audit_trail(ledger.items, ledger.applications, periods)
    return (
        union_by_name(
            periods.selectExpr(*period_key),
            audit_trail.selectExpr(*period_key, "component", "amount"),
        )
        .groupBy(*period_key)
        .agg(*named_columns(**COMPONENT_TOTALS, income_effect=total(INCOME_EFFECT)))
    )


def contra_account_rollforward(ledger: Ledger) -> DataFrame:
    """Roll the AR and AP contra account balances forward from year to year.

    A balance is ``overdrawn`` when the cumulative amount added back to income exceeds that removed.
    """
    years = get_cash_basis_years(ledger)
    group_key = [*YEAR_KEY, "side", "start_date"]
    audit_trail = build_audit_trail(ledger.items, ledger.applications, years)
    running_window = "OVER (PARTITION BY book_id, side ORDER BY start_date, year_id)"
    return (
        union_by_name(
            explode_sides(years).selectExpr(*group_key),
            audit_trail.selectExpr(*group_key, "component", "amount"),
        )
        .groupBy(*group_key)
        .agg(*named_columns(removed=OPEN_TOTAL, added_back=SETTLED_TOTAL))
        .selectExpr(
            "*", f"sum(removed - added_back) {running_window} AS closing_balance"
        )
        .selectExpr(
            *YEAR_KEY,
            "side",
            "closing_balance - removed + added_back AS opening_balance",
            "removed",
            "added_back",
            "closing_balance",
            "closing_balance < 0 AS overdrawn",
        )
    )


def cash_basis_trial_balance(ledger: Ledger) -> DataFrame:
    """Return yearly opening balance, activity and closing balance for each account used to date.

    Each book's history is split into disjoint intervals at its year boundaries. A line falls in
    exactly one interval, and an interval lies entirely before, within or after any year, even if
    years overlap. The ledger is therefore aggregated once, then rolled up from intervals to years.
    """
    lines = ledger.gl_lines.filter(
        "account_id IS NOT NULL AND amount IS NOT NULL"
    ).selectExpr(
        *BOOK_KEY,
        "line_id",
        "account_id",
        "dist_date",
        "amount",
        f"{IS_ADJUSTMENT} AS is_adjustment",
    )
    interval_totals = (
        join_to_date_spans(
            lines, _build_year_intervals(ledger.years), "dist_date", "line_id"
        )
        .withColumnRenamed("end_date", "stretch_end")
        .groupBy(*BOOK_KEY, "account_id", "stretch_end", "is_adjustment")
        .agg(*named_columns(amount="sum(amount)"))
    )
    in_year = "stretch_end BETWEEN start_date AND end_date"
    balances = (
        interval_totals.join(ledger.years, BOOK_KEY)
        .filter("stretch_end <= end_date OR stretch_end < start_date")
        .groupBy(*YEAR_KEY, "account_id")
        .agg(
            *named_columns(
                is_used="bool_or(stretch_end <= end_date)",
                opening_balance=total("amount", "stretch_end < start_date"),
                accrual_activity=total("amount", f"{in_year} AND NOT is_adjustment"),
                adjustment_activity=total("amount", f"{in_year} AND is_adjustment"),
            )
        )
        .filter("is_used")
    )
    return with_accounts(
        balances, ledger.accounts, "left", row_id="book_id"
    ).selectExpr(
        *YEAR_KEY,
        "account_id",
        "account_type",
        "opening_balance",
        "accrual_activity",
        "adjustment_activity",
        "opening_balance + accrual_activity + adjustment_activity AS closing_balance",
    )


def account_running_balance(gl_lines: DataFrame) -> DataFrame:
    """Return each GL line with its account's running balance, without and with adjustments."""
    lines = gl_lines.filter(
        "account_id IS NOT NULL AND dist_date IS NOT NULL"
    ).selectExpr(
        *BOOK_KEY,
        "line_id",
        "account_id",
        "dist_date AS line_date",
        "amount",
        "sequence",
        f"{IS_ADJUSTMENT} AS is_adjustment",
    )
    balances = with_running(
        lines,
        [*BOOK_KEY, "account_id"],
        ["line_date", "sequence", "line_id"],
        accrual=running_sum("if(is_adjustment, NULL, amount)"),
        cash=running_sum("amount"),
    )
    return balances.selectExpr(
        *BOOK_KEY,
        "line_id",
        "account_id",
        "line_date",
        "amount",
        f"{cast_money('accrual')} AS accrual_balance",
        f"{cast_money('cash')} AS cash_balance",
    )


def _build_year_intervals(years: DataFrame) -> DataFrame:
    """Build contiguous date intervals from the minimum date, each ending at a year boundary."""
    previous_end = "lag(end_date) OVER (PARTITION BY book_id ORDER BY end_date)"
    boundaries = years.selectExpr(
        *BOOK_KEY, "explode(array(start_date - 1, end_date)) AS end_date"
    )
    # A duplicate boundary yields an empty interval (start after end), which matches no date.
    return boundaries.selectExpr(
        "*", f"coalesce({previous_end} + 1, {_MIN_DATE_SQL}) AS start_date"
    )
