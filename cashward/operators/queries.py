"""Queries that run each step of the adjustment on an export or a loaded ledger.

If ``store`` (a job output directory) is given, they also read the lines and flags saved there.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashward.jobs.long_notes import assemble_notes
from cashward.ledger import DEFAULT_AS_OF, YEAR_KEY
from cashward.operators import (
    components,
    decisions,
    fiscal,
    journal,
    notes,
    numbering,
    policy,
    receipts,
)
from cashward.operators.fiscal import get_cash_basis_years
from cashward.sources.loaded import open_ledger


def resolve_policy(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Return one typed policy row per book, with defaults for missing settings."""
    ledger = open_ledger(spark, data_dir, store)
    return policy.resolve_policy(ledger.settings, ledger.years, as_of)


def audit_books(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Check each book against the three prerequisites of cash-basis reporting."""
    ledger = open_ledger(spark, data_dir, store)
    return policy.audit_books(ledger.settings, ledger.years)


def eligible_years(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the fiscal years that are eligible for a cash-basis adjustment."""
    return get_cash_basis_years(open_ledger(spark, data_dir, store))


def assign_fiscal_year(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Assign each item and application to its fiscal year."""
    ledger = open_ledger(spark, data_dir, store)
    return fiscal.assign_fiscal_year(ledger.items, ledger.applications, ledger.years)


def last_period(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the accounting period that each year's entry is posted to."""
    return fiscal.last_period(open_ledger(spark, data_dir, store).periods)


def period_transitions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Report whether each year's last period is open, needs reopening, or cannot be posted to."""
    ledger = open_ledger(spark, data_dir, store)
    return fiscal.period_transitions(ledger.periods, ledger.years)


def unapplied_receipt_memos(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return open credit memos that hold unapplied cash and block their book's adjustment."""
    ledger = open_ledger(spark, data_dir, store, sides=["AR"])
    return receipts.find_unapplied_receipt_memos(ledger.items, ledger.receipts)


def prior_year_applications(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each year's payments and credits applied to prior-year documents."""
    ledger = open_ledger(spark, data_dir, store)
    return components.prior_year_applications(
        ledger.applications, ledger.items, get_cash_basis_years(ledger)
    )


def ar_open_balance(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the revenue booked in each year and not yet collected."""
    ledger = open_ledger(spark, data_dir, store, sides=["AR"])
    return components.compute_open_balances(ledger.items, get_cash_basis_years(ledger))


def ap_open_balance(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the expense booked in each year and not yet paid."""
    ledger = open_ledger(spark, data_dir, store, sides=["AP"])
    return components.compute_open_balances(ledger.items, get_cash_basis_years(ledger))


def ar_prior_year_settled(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the amount collected in each year on prior-year receivables."""
    ledger = open_ledger(spark, data_dir, store, sides=["AR"])
    return components.prior_year_settled(
        ledger.applications, ledger.items, get_cash_basis_years(ledger)
    )


def ap_prior_year_settled(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the amount paid in each year on prior-year payables."""
    ledger = open_ledger(spark, data_dir, store, sides=["AP"])
    return components.prior_year_settled(
        ledger.applications, ledger.items, get_cash_basis_years(ledger)
    )


def adjustment_audit_trail(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return one row per document or payment that contributes to each adjustment amount."""
    ledger = open_ledger(spark, data_dir, store)
    return components.build_audit_trail_report(
        ledger.items, ledger.applications, get_cash_basis_years(ledger)
    )


def open_item_notes(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build the audit notes for each year's unpaid receivables and payables."""
    ledger = open_ledger(spark, data_dir, store)
    return assemble_notes(
        notes.format_open_item_lines(ledger.items, get_cash_basis_years(ledger)), output
    )


def settlement_notes(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build the audit notes for each year's settlements of prior-year documents."""
    ledger = open_ledger(spark, data_dir, store)
    lines = notes.format_settlement_lines(
        ledger.applications, ledger.items, get_cash_basis_years(ledger)
    )
    return assemble_notes(lines, output)


def audit_note_sizes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute the size of each audit note and whether it exceeds the limit for a ledger line."""
    ledger = open_ledger(spark, data_dir, store)
    lines = notes.format_detail_lines(
        ledger.items, ledger.applications, get_cash_basis_years(ledger)
    )
    return notes.compute_note_sizes(notes.paginate_notes(lines))


def audit_note_pages(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Split audit notes into pages of bounded size, for notes too large for a single value."""
    ledger = open_ledger(spark, data_dir, store)
    lines = notes.format_detail_lines(
        ledger.items, ledger.applications, get_cash_basis_years(ledger)
    )
    return notes.paginate_notes(lines.filter("line != ''"))


def posted_note_details(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Parse the documents listed in the notes of posted adjustments back into rows."""
    return notes.parse_posted_note_details(open_ledger(spark, data_dir, store).gl_lines)


def next_doc_number(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the document number for each year's next entry."""
    ledger = open_ledger(spark, data_dir, store)
    return numbering.next_doc_number(ledger.gl_lines, get_cash_basis_years(ledger))


def assign_series(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Assign an unused ledger sequence to each year's entry."""
    ledger = open_ledger(spark, data_dir, store)
    return numbering.assign_series(
        get_cash_basis_years(ledger), ledger.gl_lines
    ).select(*YEAR_KEY, "sequence")


def active_adjustment(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each year's latest entry, unless it was reversed."""
    ledger = open_ledger(spark, data_dir, store)
    active = numbering.active_adjustment(ledger.gl_lines, get_cash_basis_years(ledger))
    return active.select(*YEAR_KEY, "doc_number", "sequence")


def journal_lines(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build the balanced lines of each year's entry, without checking that it can be posted."""
    ledger = open_ledger(spark, data_dir, store)
    amounts = components.compute_year_amounts(
        ledger.items, ledger.applications, get_cash_basis_years(ledger)
    )
    return journal.build_journal_lines(
        amounts, ledger.years, policy.get_stored_policy(ledger.settings)
    )


def cash_adjustment_outcomes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Dry-run the adjustment, returning each year's planned entry or the reason it has none."""
    return decisions.decide_adjustments(open_ledger(spark, data_dir, store)).selectExpr(
        *YEAR_KEY, "status", "doc_number", f"bigint({journal.LINE_COUNT}) AS line_count"
    )


def reverse_adjustment_outcomes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Dry-run the reversal, returning each year's entry to reverse or the reason it has none."""
    reversals = decisions.decide_reversals(open_ledger(spark, data_dir, store))
    return reversals.select(*YEAR_KEY, "status", "doc_number", "reversed_sequence")
