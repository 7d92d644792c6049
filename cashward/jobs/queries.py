"""Job entry points that run on an export or a loaded ledger.

Each job writes its changes to ``output`` and returns a report read back from there. An ``output``
requires a ``run_id``, which distinguishes a new run from a retry. Without an ``output``, the job is
a trial run that writes to a new directory under ``spark.checkpoint.dir``. ``years`` lists
(book id, year id) pairs that override the job's default targets.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashward.jobs import (
    closing,
    handback,
    installation,
    loading,
    posting,
    recovery,
    refresh,
    year_end,
)
from cashward.ledger import DEFAULT_AS_OF, YEAR_KEY, Ledger
from cashward.plans.scratch import resolve_output_path
from cashward.sources.loaded import open_ledger

Years = Sequence[tuple[int, int]]

_POSTING_RESULT_COLUMNS = ("line_count", "credit_total", "closed_after")


def read_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the export into a typed ledger directory and return the stored data's control totals."""
    ledger = open_ledger(spark, data_dir)
    output_path = resolve_output_path(spark, output)
    return loading.control_totals(loading.load_ledger(ledger, output_path))


def refresh_ledger(
    spark: SparkSession, data_dir: str, output: str, run_id: str
) -> DataFrame:
    """Merge a newer export into a previously loaded ledger and return a change summary."""
    return refresh.refresh_loaded(open_ledger(spark, data_dir), output, run_id).summary


def apply_corrected_export(
    spark: SparkSession, data_dir: str, output: str, run_id: str
) -> DataFrame:
    """Merge a corrected export into a loaded ledger and return each amount before and after."""
    return refresh.apply_correction(open_ledger(spark, data_dir), output, run_id)


def carried_entries(
    spark: SparkSession, data_dir: str, output: str, run_id: str
) -> DataFrame:
    """Merge a newer export like ``refresh_ledger`` and return the outcome of each stored entry."""
    return refresh.refresh_loaded(open_ledger(spark, data_dir), output, run_id).entries


def carry_ledger_forward(
    spark: SparkSession,
    data_dir: str,
    newer: str,
    output: str | None = None,
    run_id: str | None = None,
    years: Years | None = None,
    notes: bool = False,
) -> DataFrame:
    """Load and close, merge a newer export, then reclose the same years using its documents."""
    old_ledger, targets = _load_ledger_and_targets(
        spark, data_dir, years, requested="close"
    )
    run_args = _resolve_output_and_run_id(spark, output, run_id)
    return year_end.carry_forward(
        old_ledger, open_ledger(spark, newer), targets, *run_args, notes
    ).summary


def hand_back_entries(
    spark: SparkSession, data_dir: str, output: str, run_id: str, destination: str
) -> DataFrame:
    """Write import files for stored entries and year flags missing from the accounting system."""
    return handback.hand_back(
        open_ledger(spark, data_dir), output, run_id, destination
    ).summary


def install_settings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Add the default cash-basis settings to every book that meets the prerequisites."""
    if output and as_of is None:
        raise ValueError(
            "An output needs as_of, which decides the first cash year that is stored."
        )
    ledger = open_ledger(spark, data_dir)
    as_of_date = as_of or DEFAULT_AS_OF
    return installation.install_defaults(
        ledger, as_of_date, *_resolve_output_and_run_id(spark, output, run_id)
    ).outcomes


def post_journal(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Post the valid staged series exactly once and return the outcome of each series."""
    ledger = open_ledger(spark, data_dir)
    return posting.post_staged_series(
        ledger, *_resolve_output_and_run_id(spark, output, run_id)
    ).outcomes


def cash_adjustment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
    years: Years | None = None,
) -> DataFrame:
    """Post the cash-basis entry for every eligible year and return the posted lines."""
    ledger, targets = _load_ledger_and_targets(spark, data_dir, years)
    result = closing.adjust_years(
        ledger, targets, *_resolve_output_and_run_id(spark, output, run_id)
    )
    header_columns = ("sequence", "doc_number", "source", "doc_type")
    return result.lines.selectExpr(
        *YEAR_KEY,
        "line_no",
        "component",
        *header_columns,
        "account_id",
        "amount",
        "dist_date",
    )


def cash_adjustment_with_notes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
    years: Years | None = None,
) -> DataFrame:
    """Post the cash-basis entries with notes listing each line's source documents."""
    ledger, targets = _load_ledger_and_targets(spark, data_dir, years)
    result = closing.adjust_years(
        ledger, targets, *_resolve_output_and_run_id(spark, output, run_id), notes=True
    )
    return result.lines.selectExpr(
        *YEAR_KEY, "line_no", "doc_number", "account_id", "amount", "notes"
    )


def reverse_adjustment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
    years: Years | None = None,
) -> DataFrame:
    """Reverse the active entry of every open year and return the posted lines."""
    ledger, targets = _load_ledger_and_targets(spark, data_dir, years)
    result = closing.reverse_adjustments(
        ledger, targets, *_resolve_output_and_run_id(spark, output, run_id)
    )
    header_columns = ("sequence", "doc_number")
    return result.lines.selectExpr(
        *YEAR_KEY,
        "reversed_line_id",
        *header_columns,
        "account_id",
        "amount",
        "dist_date",
        "notes",
    )


def close_year(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
    years: Years | None = None,
    notes: bool = False,
) -> DataFrame:
    """Adjust and close every year that has a close request."""
    ledger, targets = _load_ledger_and_targets(
        spark, data_dir, years, requested="close"
    )
    result = closing.close_years(
        ledger, targets, *_resolve_output_and_run_id(spark, output, run_id), notes
    )
    return result.outcomes.selectExpr(
        *YEAR_KEY, "status", "doc_number", "sequence", *_POSTING_RESULT_COLUMNS
    )


def reopen_year(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
    years: Years | None = None,
) -> DataFrame:
    """Reopen every year that has a reopen request and reverse its entry."""
    ledger, targets = _load_ledger_and_targets(
        spark, data_dir, years, requested="reopen"
    )
    result = closing.reopen_years(
        ledger, targets, *_resolve_output_and_run_id(spark, output, run_id)
    )
    return result.outcomes.selectExpr(
        *YEAR_KEY, "status", "doc_number", "reversed_sequence", *_POSTING_RESULT_COLUMNS
    )


def reclose_years(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
    years: Years | None = None,
    notes: bool = False,
) -> DataFrame:
    """Replace the entry of every closed year with one computed from the current documents."""
    ledger, targets = _load_ledger_and_targets(spark, data_dir, years)
    reclose_results = closing.reclose_years(
        ledger, targets, *_resolve_output_and_run_id(spark, output, run_id), notes
    )
    return closing.summarize_reclose(*reclose_results)


def close_and_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
    years: Years | None = None,
) -> DataFrame:
    """Load the export, close the requested years, and return each year's balances and income."""
    ledger, targets = _load_ledger_and_targets(
        spark, data_dir, years, requested="close"
    )
    return year_end.close_and_report(
        ledger, targets, *_resolve_output_and_run_id(spark, output, run_id)
    ).summary


def close_and_post_staged(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
    years: Years | None = None,
) -> DataFrame:
    """Close the requested years, post the staged series, and return all new series."""
    ledger, targets = _load_ledger_and_targets(
        spark, data_dir, years, requested="close"
    )
    return year_end.close_and_post_staged(
        ledger, targets, *_resolve_output_and_run_id(spark, output, run_id)
    )


def replay_year_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Apply each book's close and reopen requests sequentially."""
    ledger = open_ledger(spark, data_dir)
    result = closing.replay_requests(
        ledger, ledger.requests, *_resolve_output_and_run_id(spark, output, run_id)
    )
    return result.outcomes.selectExpr(
        "request_id",
        *YEAR_KEY,
        "action",
        "status",
        "doc_number",
        "line_count",
        "closed_after",
    )


def resume_interrupted_close(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Interrupt the requested close, resume it from the store, and show it wrote no duplicates."""
    ledger, targets = _load_ledger_and_targets(spark, data_dir, None, requested="close")
    return recovery.simulate_interrupted_close(
        ledger, targets, *_resolve_output_and_run_id(spark, output, run_id)
    )


def abandon_failed_close(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Interrupt and abandon the requested close, apply reopen requests, and return year states."""
    ledger, close_targets = _load_ledger_and_targets(
        spark, data_dir, None, requested="close"
    )
    reopen_targets = ledger.requests.filter("action = 'reopen'")
    run_args = _resolve_output_and_run_id(spark, output, run_id)
    return recovery.simulate_abandoned_close(
        ledger, close_targets, reopen_targets, *run_args
    )


def _resolve_output_and_run_id(
    spark: SparkSession, output: str | None, run_id: str | None
) -> tuple[str, str]:
    """Return the output path and run id, falling back to the trial run defaults."""
    if output and run_id is None:
        raise ValueError(
            "An output needs a run_id, which tells a new run from a retry."
        )
    return resolve_output_path(spark, output), run_id or "trial"


def _load_ledger_and_targets(
    spark: SparkSession,
    data_dir: str,
    years: Years | None,
    requested: str | None = None,
) -> tuple[Ledger, DataFrame | None]:
    """Open the ledger and return it with its target years.

    The targets are ``years`` if given, otherwise the requests for the ``requested`` action,
    otherwise ``None``, which means all years.
    """
    ledger = open_ledger(spark, data_dir)
    if years is not None:
        return ledger, spark.createDataFrame(years, "book_id BIGINT, year_id BIGINT")
    return ledger, (
        ledger.requests.filter(f"action = '{requested}'") if requested else None
    )
