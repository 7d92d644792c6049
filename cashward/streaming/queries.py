"""Entry points that run each streaming job over all available data in an export directory.

Rerunning with the same ``output`` processes only the files that have landed since the last run.
Without an ``output``, a job does a trial run in a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashward.ledger import YEAR_KEY
from cashward.operators.fiscal import get_cash_basis_years
from cashward.plans.scratch import resolve_output_path, persist_for_reuse
from cashward.sources.exports import open_export, stream_export
from cashward.streaming import monitors, requests, totals


def stream_open_balances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each year's unpaid receivables and payables, updated as items arrive."""
    items = stream_export(spark, data_dir, "items")
    years = persist_for_reuse(get_cash_basis_years(open_export(spark, data_dir)))
    return totals.track_open_balances(
        items, years, resolve_output_path(spark, output)
    ).catch_up()


def stream_prior_year_settled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each year's settlements of prior-year documents, updated as applications arrive."""
    ledger = open_export(spark, data_dir)
    applications = stream_export(spark, data_dir, "applications")
    years = persist_for_reuse(get_cash_basis_years(ledger))
    job = totals.track_settlements(
        applications, ledger.items, years, resolve_output_path(spark, output)
    )
    return job.catch_up()


def stream_backdated_postings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return daily counts of lines backdated into a year that had already ended."""
    gl_lines = stream_export(spark, data_dir, "gl_lines")
    years = open_export(spark, data_dir).years
    job = totals.track_backdated_postings(
        gl_lines, years, resolve_output_path(spark, output)
    )
    return job.catch_up().select(
        *YEAR_KEY, "entry_day", "line_count", "credit_total", "days_late"
    )


def stream_receipt_guard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return alerts for matching credit memos and cash receipts that will block a close."""
    items = stream_export(spark, data_dir, "items", sides=["AR"])
    receipts = stream_export(spark, data_dir, "receipts")
    return monitors.guard_receipts(
        items, receipts, resolve_output_path(spark, output)
    ).catch_up()


def stream_series_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return whether each staged series is ready to post, updated as its lines arrive."""
    staged_lines = stream_export(spark, data_dir, "staged_lines")
    gl_lines = open_export(spark, data_dir).gl_lines
    return monitors.validate_series(
        staged_lines, gl_lines, resolve_output_path(spark, output)
    ).catch_up()


def stream_active_adjustment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each book's latest adjustment per calendar year, and whether it is still active."""
    gl_lines = stream_export(spark, data_dir, "gl_lines")
    return monitors.track_adjustments(
        gl_lines, resolve_output_path(spark, output)
    ).catch_up()


def stream_year_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the pending close or reopen action for each year, based on its latest request."""
    request_stream = stream_export(spark, data_dir, "requests")
    years = open_export(spark, data_dir).years
    return requests.track_year_requests(
        request_stream, years, resolve_output_path(spark, output)
    ).catch_up()


def stream_close_years(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Adjust and close years as their close requests arrive, each exactly once."""
    request_stream = stream_export(spark, data_dir, "requests")
    ledger = open_export(spark, data_dir)
    return requests.close_on_request(
        request_stream, ledger, resolve_output_path(spark, output)
    ).catch_up()
