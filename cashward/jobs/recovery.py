"""Abandon failed runs, and simulate resuming or abandoning an interrupted close.

The simulations inject a failure at the worst point: after the entries are posted but before any
year is closed.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from cashward.functions.expressions import named_columns
from cashward.functions.money import CREDIT_TOTAL, coalesce_zero
from cashward.jobs.closing import close_years, reopen_years
from cashward.ledger import BOOK_KEY, YEAR_KEY, Ledger
from cashward.operators.fiscal import get_cash_basis_years, join_to_date_spans
from cashward.operators.numbering import next_doc_number
from cashward.sources.run_table import validate_run_id
from cashward.sources.runs import RunLog
from cashward.sources.store import LedgerStore


class _SimulatedFailure(Exception):
    """Raised to abort the first attempt of a close."""


def abandon_run(spark: SparkSession, output: str, run_name: str) -> None:
    """Abandon an interrupted run.

    ``run_name`` is the name in the error raised by the runs it blocks, such as ``close.july``.
    Its lines, flags and decisions are invalidated atomically, its numbers are released, and the
    store accepts other runs again. This is idempotent, and a finished run is rejected.
    """
    validate_run_id(run_name)
    RunLog(spark, output.rstrip("/")).abandon(run_name)


def simulate_abandoned_close(
    ledger: Ledger,
    close_targets: DataFrame,
    reopen_targets: DataFrame,
    output: str,
    run_id: str,
) -> DataFrame:
    """Interrupt a close after posting, abandon it, reopen years, and return each year's state.

    The result must match the state produced by running only the reopen.
    """
    _run_partial_close(ledger, close_targets, output, run_id)
    abandon_run(ledger.spark, output, f"close.{run_id}")
    return _get_year_states(reopen_years(ledger, reopen_targets, output, run_id).ledger)


def simulate_interrupted_close(
    ledger: Ledger, targets: DataFrame | None, output: str, run_id: str
) -> DataFrame:
    """Interrupt a close after posting, resume it, resubmit it, and summarize the stored data.

    Use this to verify that a storage system upholds the exactly-once guarantee. The attempts share
    only the output directory, so each year must end up with at most one new entry.
    """
    _run_partial_close(ledger, targets, output, run_id)
    close_years(ledger, targets, output, run_id)
    close_years(ledger, targets, output, run_id)
    return _summarize_stored_years(LedgerStore(ledger, output))


def _run_partial_close(
    ledger: Ledger, targets: DataFrame | None, output: str, run_id: str
) -> None:
    def inject_failure(_posted_df: DataFrame) -> None:
        raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        close_years(ledger, targets, output, run_id, before_closing=inject_failure)


def _get_year_states(ledger: Ledger) -> DataFrame:
    """Return each year's closed flag, totals of the lines dated in it, and next document number."""
    lines_df = ledger.gl_lines.select(*BOOK_KEY, "line_id", "dist_date", "amount")
    totals_df = (
        join_to_date_spans(lines_df, ledger.years, "dist_date", "line_id")
        .groupBy(*YEAR_KEY)
        .agg(*named_columns(line_count="count(*)", credit_total=CREDIT_TOTAL))
    )
    return (
        ledger.years.join(totals_df, YEAR_KEY, "left")
        .join(
            next_doc_number(ledger.gl_lines, get_cash_basis_years(ledger)),
            YEAR_KEY,
            "left",
        )
        .selectExpr(
            *YEAR_KEY,
            "is_closed IS TRUE AS is_closed",
            "coalesce(line_count, 0) AS line_count",
            f"{coalesce_zero('credit_total')} AS credit_total",
            "doc_number AS next_number",
        )
    )


def _summarize_stored_years(store: LedgerStore) -> DataFrame:
    """Return each year's closed flag and totals of the lines added across all runs and attempts."""
    added_totals_df = (
        store.table("gl_lines")
        .read()
        .groupBy(*YEAR_KEY)
        .agg(
            *named_columns(
                new_entries="count(DISTINCT sequence)",
                new_lines="count(*)",
                credit_total=CREDIT_TOTAL,
                doc_number="max(doc_number)",
            )
        )
    )
    years_df = store.ledger().years
    return years_df.join(added_totals_df, YEAR_KEY, "left").selectExpr(
        *YEAR_KEY,
        "is_closed",
        "coalesce(new_entries, 0) AS new_entries",
        "coalesce(new_lines, 0) AS new_lines",
        f"{coalesce_zero('credit_total')} AS credit_total",
        "doc_number",
    )
