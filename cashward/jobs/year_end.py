"""Year-end pipelines that run a close and its surrounding steps on one stored ledger."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cashward.functions.documents import IS_INCOME_ACCOUNT
from cashward.functions.expressions import named_columns
from cashward.functions.money import total
from cashward.jobs.closing import (
    YearRunResult,
    close_years,
    reclose_years,
    with_posted_totals,
)
from cashward.jobs.loading import load_ledger
from cashward.jobs.posting import post_staged_series
from cashward.jobs.refresh import RefreshResult, refresh_loaded
from cashward.ledger import BOOK_KEY, SERIES_KEY, YEAR_KEY, Ledger
from cashward.operators.accounts import with_accounts
from cashward.operators.fiscal import join_to_date_spans
from cashward.plans.frames import union_by_name
from cashward.reports.statements import accrual_to_cash_income, cash_basis_trial_balance
from cashward.sources.loaded import open_loaded
from cashward.sources.store import LedgerStore


@dataclass(frozen=True)
class CloseReportResult:
    """The result of a close and the two financial statements stored immediately after it."""

    close: YearRunResult
    trial_balance: DataFrame
    income: DataFrame

    @property
    def summary(self) -> DataFrame:
        """Each year's balance sheet, income, and the change in income caused by this close."""
        ledger = self.close.ledger
        income_lines_df = with_accounts(
            self.close.lines, ledger.accounts.filter(IS_INCOME_ACCOUNT)
        )
        income_amounts_df = income_lines_df.selectExpr(
            *BOOK_KEY, "line_id", "dist_date", "amount"
        )
        aggregations = named_columns(
            is_closed="max(is_closed)",
            assets=total("-closing_balance", "account_type = 'A'"),
            liabilities=total("closing_balance", "account_type = 'L'"),
            equity=total("closing_balance", "account_type = 'Q'"),
            accumulated_income=total("closing_balance", IS_INCOME_ACCOUNT),
            unclassified=total(
                "closing_balance",
                "(account_type IN ('A', 'L', 'Q', 'R', 'E')) IS NOT TRUE",
            ),
            accrual_income=total("accrual_activity", IS_INCOME_ACCOUNT),
            posted_income=total(
                "accrual_activity + adjustment_activity", IS_INCOME_ACCOUNT
            ),
            income_change=total("amount"),
        )
        combined_df = union_by_name(
            ledger.years.selectExpr(*YEAR_KEY, "is_closed"),
            self.trial_balance,
            join_to_date_spans(
                income_amounts_df, ledger.years, "dist_date", "line_id"
            ).selectExpr(*YEAR_KEY, "amount"),
        )
        return combined_df.groupBy(*YEAR_KEY).agg(*aggregations)


@dataclass(frozen=True)
class CarryForwardResult:
    """The results of the first close, the merge of a newer export, the reopen and the reclose."""

    first: YearRunResult
    refresh: RefreshResult
    reopening: YearRunResult
    final: YearRunResult

    @property
    def moved_entries(self) -> DataFrame:
        """Entries whose ``sequence`` collided with the newer export, with their ``new_sequence``."""
        return self.refresh.entries.filter("fate = 'MOVED'").drop("fate")

    @property
    def summary(self) -> DataFrame:
        """The status, document number and credit total of all three runs, per target year."""

        def select_outcomes(result: YearRunResult, *column_names: str) -> DataFrame:
            outcomes_df = result.outcomes.select(
                *YEAR_KEY, "status", "doc_number", "credit_total"
            )
            return outcomes_df.toDF(*YEAR_KEY, *column_names)

        first_df = select_outcomes(
            self.first, "first_status", "first_number", "first_credit"
        )
        reopen_df = select_outcomes(
            self.reopening, "reopen_status", "reversed_number", "reversed_credit"
        )
        final_df = select_outcomes(
            self.final, "final_status", "final_number", "final_credit"
        )
        closed_flags_df = self.final.decisions.select(*YEAR_KEY, "closed_after")
        return (
            first_df.join(reopen_df, YEAR_KEY)
            .join(final_df, YEAR_KEY)
            .join(closed_flags_df, YEAR_KEY)
        )


def carry_forward(
    old_export: Ledger,
    new_export: Ledger,
    targets: DataFrame,
    output: str,
    run_id: str,
    notes: bool = False,
) -> CarryForwardResult:
    """Close the target years on ``old_export``, merge ``new_export``, and reclose them.

    Each stage reads the ledger from ``output`` again, so it could also run as a separate job.
    """
    spark = old_export.spark
    load_ledger(old_export, output)
    first_close = close_years(
        open_loaded(spark, output), targets, output, run_id, notes
    )
    refresh_result = refresh_loaded(new_export, output, run_id)
    reclose_results = reclose_years(
        open_loaded(spark, output), first_close.decisions, output, run_id, notes
    )
    return CarryForwardResult(first_close, refresh_result, *reclose_results)


def close_and_report(
    export: Ledger, targets: DataFrame | None, output: str, run_id: str
) -> CloseReportResult:
    """Load an export into ``output``, close the target years, and store the statements."""
    loaded_ledger = load_ledger(export, output)
    close_result = close_years(loaded_ledger, targets, output, run_id)
    store = LedgerStore(loaded_ledger, output)
    trial_balance_df = store.table("reports/cash_basis_trial_balance").append_once(
        run_id, lambda: cash_basis_trial_balance(close_result.ledger)
    )
    income_df = store.table("reports/accrual_to_cash_income").append_once(
        run_id, lambda: accrual_to_cash_income(close_result.ledger)
    )
    return CloseReportResult(close_result, trial_balance_df, income_df)


def close_and_post_staged(
    ledger: Ledger, targets: DataFrame | None, output: str, run_id: str
) -> DataFrame:
    """Close the target years, post the staged series, and return every newly added series."""
    close_result = close_years(ledger, targets, output, run_id)
    posting_result = post_staged_series(ledger, output, run_id)
    new_series_df = union_by_name(
        close_result.decisions.filter("status = 'CREATED'").selectExpr(
            *SERIES_KEY, "'CLOSE' AS origin", "year_id AS origin_id"
        ),
        posting_result.outcomes.filter("status = 'POSTED'").selectExpr(
            *SERIES_KEY, "'STAGED' AS origin", "sequence AS origin_id"
        ),
    )
    stored_lines_df = LedgerStore(ledger, output).table("gl_lines").read()
    return with_posted_totals(new_series_df, stored_lines_df, "origin_id").selectExpr(
        *BOOK_KEY, "origin", "origin_id", "sequence", "line_count", "credit_total"
    )
