"""Reconciliations of amounts that are recorded in two places in the books."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashward.functions.documents import (
    IS_CASH_SOURCE,
    IS_CREDIT,
    OPEN_BALANCE,
    signed_amount,
)
from cashward.functions.expressions import first_matching_label, named_columns
from cashward.functions.money import coalesce_zero, total
from cashward.ledger import BOOK_KEY, ITEM_KEY, SIDE_KEY, YEAR_KEY, Ledger
from cashward.operators.accounts import with_accounts
from cashward.operators.applications import (
    unpivot_applications,
    filter_active_applications,
)
from cashward.operators.components import (
    OPEN_TOTAL,
    SETTLED_TOTAL,
    build_audit_trail,
    build_year_end_movements,
)
from cashward.operators.fiscal import (
    explode_sides,
    get_cash_basis_years,
    join_to_date_spans,
)
from cashward.operators.receipts import PAYMENT_KEY, aggregate_cash_by_payment
from cashward.plans.frames import union_by_name

_YEAR_SIDE_KEY = [*YEAR_KEY, "side"]


def item_paid_reconciliation(items: DataFrame, applications: DataFrame) -> DataFrame:
    """Find items whose paid and applied amounts differ, or whose open flag and balance conflict.

    Credit memos and deposits are settled as the source of an application, other items as its target.
    """
    agg_exprs = named_columns(
        used=total("target_paid", "as_source"),
        got=total("target_paid", "NOT as_source"),
    )
    applied_totals = (
        unpivot_applications(applications).groupBy(*ITEM_KEY).agg(*agg_exprs)
    )
    return (
        items.join(applied_totals, ITEM_KEY, "left")
        .selectExpr(
            *ITEM_KEY,
            "amount",
            "paid",
            "is_open",
            f"{coalesce_zero(f'if({IS_CREDIT}, used, got)')} AS applied",
            "NOT paid <=> applied AS paid_differs",
            "is_open IS NULL OR (is_open = (amount = paid)) IS TRUE AS flag_differs",
        )
        .filter("paid_differs OR flag_differs")
    )


def receipt_reconciliation(ledger: Ledger) -> DataFrame:
    """Find mismatches between cash received and applied, by customer, date and document number."""
    status_expr = first_matching_label(
        {
            "UNAPPLIED": "applied IS NULL",
            "NO_RECEIPT": "received IS NULL",
            "UNDER_APPLIED": "received > applied",
        },
        otherwise="OVER_APPLIED",
    )
    return (
        aggregate_cash_by_payment(
            ledger.receipts.filter("NOT is_void"), ledger.applications, ledger.items
        )
        .filter("NOT received <=> applied")
        .selectExpr(
            *PAYMENT_KEY,
            f"{coalesce_zero('received')} AS received",
            f"{coalesce_zero('applied')} AS applied",
            f"{status_expr} AS status",
        )
    )


def subledger_gl_reconciliation(ledger: Ledger) -> DataFrame:
    """Reconcile each book's open receivables and payables with their GL control accounts."""
    balances = ledger.items.selectExpr(
        *SIDE_KEY, f"if(is_open, {OPEN_BALANCE}, NULL) AS balance"
    )
    postings = with_accounts(ledger.gl_lines, ledger.accounts, "left")
    return (
        union_by_name(
            balances, postings.selectExpr(*BOOK_KEY, "account_role", "amount")
        )
        .groupBy(*BOOK_KEY)
        .agg(
            *named_columns(
                ar_items=total("balance", "side = 'AR'"),
                ar_ledger=total("-amount", "account_role = 'ar'"),
                ap_items=total("balance", "side = 'AP'"),
                ap_ledger=total("amount", "account_role = 'ap'"),
            )
        )
        .selectExpr(
            *BOOK_KEY,
            "stack(2, 'AR', ar_items, ar_ledger, 'AP', ap_items, ap_ledger)"
            " AS (side, subledger_balance, ledger_balance)",
        )
        .selectExpr("*", "subledger_balance - ledger_balance AS difference")
    )


def year_end_open_balances(ledger: Ledger) -> DataFrame:
    """Compare each year-end open balance with the export snapshot balance the adjustment uses.

    The difference is the amount paid after year end, which the adjustment no longer subtracts
    from that year but still adds to the next.
    """
    years = get_cash_basis_years(ledger)
    movements = build_year_end_movements(ledger.items, ledger.applications, years)
    return (
        union_by_name(explode_sides(years).selectExpr(*_YEAR_SIDE_KEY), movements)
        .groupBy(*_YEAR_SIDE_KEY)
        .agg(
            *named_columns(
                year_end_amount=total("at_year_end"), snapshot_amount=total("at_export")
            )
        )
        .selectExpr("*", "year_end_amount - snapshot_amount AS difference")
    )


def direct_cash_crosscheck(ledger: Ledger) -> DataFrame:
    """Compare each year's adjusted billings with the cash actually applied in that year."""
    years = get_cash_basis_years(ledger)
    billings = ledger.items.selectExpr(
        *SIDE_KEY,
        "item_id AS record_id",
        "dist_date AS day",
        f"{signed_amount('amount')} AS billed",
    )
    cash_applications = (
        filter_active_applications(ledger.applications)
        .filter(IS_CASH_SOURCE)
        .selectExpr(
            *SIDE_KEY,
            "application_id AS record_id",
            "applied_date AS day",
            "target_paid",
        )
    )
    transactions = join_to_date_spans(
        union_by_name(billings, cash_applications), years, "day", "record_id"
    )
    audit_trail = build_audit_trail(ledger.items, ledger.applications, years)
    return (
        union_by_name(
            explode_sides(years).selectExpr(*_YEAR_SIDE_KEY),
            transactions.selectExpr(*_YEAR_SIDE_KEY, "billed", "target_paid"),
            audit_trail.selectExpr(*_YEAR_SIDE_KEY, "component", "amount"),
        )
        .groupBy(*_YEAR_SIDE_KEY)
        .agg(
            *named_columns(
                billed=total("billed"),
                adjusted=f"{total('billed')} - {OPEN_TOTAL} + {SETTLED_TOTAL}",
                cash_applied=total("target_paid"),
            )
        )
        .selectExpr("*", "adjusted - cash_applied AS difference")
    )
