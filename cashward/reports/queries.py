"""Entry points that run the reports against an export or a loaded ledger.

If ``store`` (a job output directory) is given, each report also reads the lines and flags in it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashward.ledger import DEFAULT_AS_OF
from cashward.reports import alternatives, breakdowns, statements, subledger
from cashward.sources.loaded import open_ledger


def adjustment_rollup(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the adjustments' income effect, subtotalled by book, year, component and type."""
    return breakdowns.adjustment_rollup(open_ledger(spark, data_dir, store))


def adjustment_by_account(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Break down each adjustment by the revenue and expense accounts of its documents."""
    return breakdowns.adjustment_by_account(open_ledger(spark, data_dir, store))


def top_parties_by_component(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the top five parties in each component by absolute amount."""
    return breakdowns.top_parties_by_component(open_ledger(spark, data_dir, store))


def settlement_vintages(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Break down each year's settlements by the year in which their documents were booked."""
    return breakdowns.settlement_vintages(open_ledger(spark, data_dir, store))


def uncounted_settlements(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Summarize the settlements excluded from the adjustment, by reason."""
    return breakdowns.uncounted_settlements(open_ledger(spark, data_dir, store))


def adjustment_audit_sample(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return a monetary-unit sample of size ten from the documents in each year's adjustment."""
    return breakdowns.adjustment_audit_sample(open_ledger(spark, data_dir, store))


def approx_affected_parties(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate the number of distinct customers and vendors affected by the adjustments."""
    return breakdowns.approx_affected_parties(open_ledger(spark, data_dir, store))


def accrual_to_cash_income(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Reconcile each year's revenue, expense and income from accrual to cash basis."""
    return statements.accrual_to_cash_income(open_ledger(spark, data_dir, store))


def period_cash_adjustment(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the four adjustment components for each month or quarter."""
    return statements.period_cash_adjustment(open_ledger(spark, data_dir, store))


def contra_account_rollforward(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Roll the contra account balances forward from year to year."""
    return statements.contra_account_rollforward(open_ledger(spark, data_dir, store))


def cash_basis_trial_balance(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each year's trial balance, with the adjustments in a separate column."""
    return statements.cash_basis_trial_balance(open_ledger(spark, data_dir, store))


def account_running_balance(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the general ledger with running account balances on accrual and cash basis."""
    return statements.account_running_balance(
        open_ledger(spark, data_dir, store).gl_lines
    )


def year_end_journal_lines(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build each year's journal entry from year-end balances instead of export-time balances."""
    return alternatives.year_end_journal_lines(open_ledger(spark, data_dir, store))


def unblocking_effect(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute the yearly income change if the memos blocking a book are rebooked as deposits."""
    return alternatives.unblocking_effect(
        open_ledger(spark, data_dir, store, sides=["AR"])
    )


def open_item_aging(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Return each party's unpaid balance by age."""
    return subledger.open_item_aging(open_ledger(spark, data_dir, store).items, as_of)


def credit_application_plan(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Propose how to apply open credits to open bills, oldest first."""
    return subledger.credit_application_plan(open_ledger(spark, data_dir, store).items)


def settlement_clusters(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find clusters of documents that are linked by applications and must be reversed together."""
    ledger = open_ledger(spark, data_dir, store)
    return subledger.settlement_clusters(ledger.items, ledger.applications)


def approx_days_to_settle(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return approximate percentiles of days to payment for each book's documents."""
    ledger = open_ledger(spark, data_dir, store)
    return subledger.approx_days_to_settle(ledger.items, ledger.applications)
