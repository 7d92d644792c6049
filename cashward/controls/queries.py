"""Query entry points that run the checks against an export or a loaded ledger.

If ``store`` (a job output directory) is given, each query also reads its lines and flags.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashward.controls import (
    documents,
    entries,
    general_ledger,
    readiness,
    reconciliations,
)
from cashward.ledger import DEFAULT_AS_OF
from cashward.operators.fiscal import get_cash_basis_years
from cashward.sources.loaded import open_ledger


def close_readiness(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Report whether each book is ready to close, with counts of blocking issues."""
    return readiness.close_readiness(
        open_ledger(spark, data_dir, store, sides=["AR"]), as_of
    )


def calendar_audit(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find fiscal years that overlap, leave gaps, share an end year or have missing periods."""
    ledger = open_ledger(spark, data_dir, store)
    return readiness.calendar_audit(ledger.years, ledger.periods)


def adjustment_register(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """List all posted adjustments with their state: active, reversed or incompletely reversed."""
    return entries.adjustment_register(open_ledger(spark, data_dir, store).gl_lines)


def year_entry_consistency(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Check that each year's count of active entries is consistent with its closed flag."""
    return entries.year_entry_consistency(open_ledger(spark, data_dir, store))


def adjustment_drift(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compare posted entries, per account, with amounts recomputed from current documents."""
    return entries.adjustment_drift(open_ledger(spark, data_dir, store))


def late_postings(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find years that received postings after they were adjusted."""
    return entries.late_postings(open_ledger(spark, data_dir, store))


def unbalanced_series(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find posted series that are unbalanced or have null amounts or unknown accounts."""
    ledger = open_ledger(spark, data_dir, store)
    return general_ledger.unbalanced_series(ledger.gl_lines, ledger.accounts)


def sequence_gaps(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find ranges of ledger sequence numbers that were allocated but never posted."""
    ledger = open_ledger(spark, data_dir, store)
    return general_ledger.sequence_gaps(ledger.gl_lines, ledger.staged_lines)


def application_exceptions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find applications whose data is missing or inconsistent with their items."""
    ledger = open_ledger(spark, data_dir, store)
    return documents.application_exceptions(ledger.applications, ledger.items)


def cutoff_exceptions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find documents and receipts whose two dates straddle a fiscal year boundary."""
    ledger = open_ledger(spark, data_dir, store)
    return documents.cutoff_exceptions(
        ledger.items, ledger.applications, get_cash_basis_years(ledger)
    )


def near_miss_receipt_memos(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find credit memos that resemble unapplied cash but do not block their book's close."""
    ledger = open_ledger(spark, data_dir, store, sides=["AR"])
    return documents.near_miss_receipt_memos(ledger.items, ledger.receipts)


def duplicate_documents(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find likely duplicate invoices and vouchers."""
    return documents.duplicate_documents(open_ledger(spark, data_dir, store).items)


def item_paid_reconciliation(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find items whose paid amount or open flag is inconsistent with their applications."""
    ledger = open_ledger(spark, data_dir, store)
    return reconciliations.item_paid_reconciliation(ledger.items, ledger.applications)


def receipt_reconciliation(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find cash that was received but not applied, or applied but not received."""
    return reconciliations.receipt_reconciliation(
        open_ledger(spark, data_dir, store, sides=["AR"])
    )


def subledger_gl_reconciliation(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Reconcile open receivables and payables with their control accounts."""
    return reconciliations.subledger_gl_reconciliation(
        open_ledger(spark, data_dir, store)
    )


def year_end_open_balances(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compare year-end balances reconstructed from applications with export snapshot balances."""
    return reconciliations.year_end_open_balances(open_ledger(spark, data_dir, store))


def direct_cash_crosscheck(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compare adjusted billings with the cash applied in the same year."""
    return reconciliations.direct_cash_crosscheck(open_ledger(spark, data_dir, store))
