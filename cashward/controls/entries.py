"""Checks that posted adjustments are complete, unique and up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashward.functions import entry_numbers as numbers
from cashward.functions.documents import IS_INCOME_ACCOUNT, UNSET_ACCOUNT
from cashward.functions.expressions import first_matching_label, named_columns
from cashward.functions.money import total
from cashward.ledger import BOOK_KEY, SERIES_KEY, YEAR_KEY, Ledger
from cashward.operators.accounts import with_accounts
from cashward.operators.components import COMPONENT_TOTALS, compute_year_amounts
from cashward.operators.fiscal import get_cash_basis_years, join_to_date_spans
from cashward.operators.journal import build_journal_lines
from cashward.operators.numbering import COUNTER_KEY, active_adjustment
from cashward.operators.policy import get_stored_policy
from cashward.operators.series import join_series_lines
from cashward.plans.frames import union_by_name
from cashward.plans.scratch import materialize
from cashward.plans.sieve import sieve

_DOC_NUMBER_KEY = [*BOOK_KEY, "doc_number"]


def adjustment_register(gl_lines: DataFrame) -> DataFrame:
    """List each adjustment number and whether its series net to zero on every account."""
    state_expr = first_matching_label(
        {"STANDING": "series_count = 1", "REVERSED": "residual = 0"},
        otherwise="INCOMPLETE",
    )
    series_key = [*_DOC_NUMBER_KEY, "sequence"]
    account_key = [*_DOC_NUMBER_KEY, "account_id"]
    return (
        gl_lines.filter(numbers.HAS_PREFIX_IN_ANY_CASE)
        .groupingSets([series_key, account_key], *series_key, "account_id")
        .agg(*named_columns(is_series="grouping(sequence) = 0", net="sum(amount)"))
        .groupBy(*_DOC_NUMBER_KEY)
        .agg(
            *named_columns(
                well_formed=numbers.IS_WELL_FORMED,
                series_count="count_if(is_series)",
                first_sequence="min(sequence)",
                last_sequence="max(sequence)",
                residual=total("abs(net)", "NOT is_series"),
            )
        )
        .selectExpr("*", f"{state_expr} AS state")
    )


def year_entry_consistency(ledger: Ledger) -> DataFrame:
    """Compare each cash-basis year's closed flag with its count of active (unreversed) entries."""
    active_counts = (
        ledger.gl_lines.filter(
            f"{numbers.HAS_EXACT_PREFIX} AND {numbers.IS_WELL_FORMED}"
        )
        .groupBy(*_DOC_NUMBER_KEY)
        .agg(
            *named_columns(
                end_year=numbers.YEAR_IN_NUMBER, stands="min(sequence) = max(sequence)"
            )
        )
        .groupBy(*COUNTER_KEY)
        .agg(*named_columns(standing="count_if(stands)"))
    )
    has_amounts = " OR ".join(f"{amount} != 0" for amount in COMPONENT_TOTALS)
    finding_expr = first_matching_label(
        {
            "POSTED_TWICE": "standing_entries > 1",
            "LEFT_STANDING": "standing_entries = 1 AND is_closed IS NOT TRUE",
            "MISSING": f"standing_entries = 0 AND is_closed AND ({has_amounts})",
        },
        otherwise="OK",
    )
    years = get_cash_basis_years(ledger)
    amounts = compute_year_amounts(
        ledger.items, ledger.applications, years.filter("is_closed")
    )
    return (
        years.join(amounts, YEAR_KEY, "left")
        .selectExpr("*", f"{numbers.END_YEAR} AS end_year")
        .join(active_counts, COUNTER_KEY, "left")
        .selectExpr(
            *YEAR_KEY,
            "is_closed IS TRUE AS is_closed",
            "coalesce(standing, 0) AS standing_entries",
            f"{finding_expr} AS finding",
        )
    )


def adjustment_drift(ledger: Ledger) -> DataFrame:
    """Compare each active entry, per account, with the entry recomputed from current documents."""
    active_entries = _active_entries(ledger)
    posted = join_series_lines(
        active_entries, ledger.gl_lines, "account_id", "amount AS posted"
    )
    amounts = compute_year_amounts(
        ledger.items, ledger.applications, active_entries.drop("doc_number")
    )
    lines = build_journal_lines(
        amounts, active_entries, get_stored_policy(ledger.settings)
    )
    current = lines.selectExpr(*YEAR_KEY, "account_id", "amount AS current")
    return (
        union_by_name(posted, current.join(active_entries, YEAR_KEY))
        .fillna({"account_id": UNSET_ACCOUNT})
        .groupBy(*YEAR_KEY, "account_id", "doc_number")
        .agg(
            *named_columns(
                posted_amount=total("posted"), current_amount=total("current")
            )
        )
        .selectExpr("*", "current_amount - posted_amount AS difference")
    )


def late_postings(ledger: Ledger) -> DataFrame:
    """Count the postings created after each year's active entry and sum their income effect."""
    adjusted_years = materialize(
        join_series_lines(_active_entries(ledger), ledger.gl_lines, "created_at")
        .groupBy(*YEAR_KEY, "start_date", "end_date", "doc_number")
        .agg(*named_columns(adjusted_at="max(created_at)"))
    )
    regular_lines = ledger.gl_lines.filter(f"NOT {numbers.IS_ADJUSTMENT}").selectExpr(
        *SERIES_KEY, "line_id", "account_id", "amount", "dist_date", "created_at"
    )
    # Only a backdated line can be late for a year that was adjusted after it ended. Most lines
    # are not backdated, so they only need to be joined to the few years that were adjusted early.
    is_backdated = "date(created_at) > dist_date"
    early_adjusted_years = adjusted_years.filter("date(adjusted_at) <= end_date")
    non_backdated_lines = sieve(
        regular_lines.filter(f"NOT {is_backdated}"), early_adjusted_years, BOOK_KEY
    )
    lines_with_year = union_by_name(
        join_to_date_spans(
            regular_lines.filter(is_backdated), adjusted_years, "dist_date", "line_id"
        ),
        join_to_date_spans(
            non_backdated_lines, early_adjusted_years, "dist_date", "line_id"
        ),
    )
    return (
        with_accounts(
            lines_with_year.filter("created_at > adjusted_at"), ledger.accounts, "left"
        )
        .groupBy(*YEAR_KEY, "doc_number")
        .agg(
            *named_columns(
                line_count="count(*)",
                series_count="count(DISTINCT sequence)",
                income_effect=total("amount", IS_INCOME_ACCOUNT),
            )
        )
    )


def _active_entries(ledger: Ledger) -> DataFrame:
    """Return cash-basis years with an active entry, materialized for accurate size statistics."""
    return materialize(active_adjustment(ledger.gl_lines, get_cash_basis_years(ledger)))
