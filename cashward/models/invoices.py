"""Reconstruct invoice payment history from dated applications.

The items' own ``paid`` and ``is_open`` columns reflect the export date and would leak future
information, so they are never passed to the models.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from cashward.functions.documents import IS_INVOICE
from cashward.functions.expressions import named_columns
from cashward.functions.money import total
from cashward.ledger import ITEM_KEY
from cashward.operators.applications import filter_active_applications

INVOICE_COLUMNS = [*ITEM_KEY, "party_id", "dist_date", "amount"]


def subtract_years(day: date, years: int) -> date:
    """Return the date ``years`` years before ``day``; 29 February always becomes the 28th."""
    is_leap_day = (day.month, day.day) == (2, 29)
    return day.replace(year=day.year - years, day=28 if is_leap_day else day.day)


def clamped_ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a payment ratio, clamped to [0, 1] to handle refunds and overpayments."""
    return f"least(greatest(double({numerator}) / double({denominator}), 0), 1)"


def aggregate_daily_payments(
    items_df: DataFrame, applications_df: DataFrame
) -> DataFrame:
    """Return daily ``applied`` totals for each dated invoice or voucher with a positive amount.

    Payments are aggregated by invoice and ``applied_date`` before the join, which bounds the rows
    per invoice regardless of its payment count. An invoice with no payments gets one row with null
    payment columns.
    """
    daily_payments_df = (
        filter_active_applications(applications_df)
        .withColumnRenamed("target_item_id", "item_id")
        .groupBy(*ITEM_KEY, "applied_date")
        .agg(*named_columns(applied="sum(target_paid)"))
    )
    invoices_df = items_df.filter(
        f"{IS_INVOICE} AND amount > 0 AND dist_date IS NOT NULL"
    )
    return invoices_df.select(*INVOICE_COLUMNS).join(
        daily_payments_df, ITEM_KEY, "left"
    )


def build_invoice_payment_totals(
    items_df: DataFrame, applications_df: DataFrame, **cutoffs: str
) -> DataFrame:
    """Return each invoice from ``aggregate_daily_payments`` with its total paid as of each cutoff.

    ``cutoffs`` maps each output column name to a SQL expression for its inclusive end date, which
    may reference the invoice's ``dist_date``.
    """
    sums = {
        name: total("applied", f"applied_date <= {cutoff}")
        for name, cutoff in cutoffs.items()
    }
    return (
        aggregate_daily_payments(items_df, applications_df)
        .groupBy(*INVOICE_COLUMNS)
        .agg(*named_columns(**sums))
    )
