"""Detect cash receipts that were booked as credit memos, which block a book's adjustment.

An open credit memo counts as an allowance and reduces uncollected revenue. If it actually holds
cash that was received and not yet applied, the adjustment would misstate income.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashward.functions.documents import RECEIPT_NOTE, UNAPPLIED_PREFIX
from cashward.functions.expressions import named_columns
from cashward.ledger import BOOK_KEY
from cashward.operators.applications import filter_active_applications, with_item
from cashward.plans.frames import union_by_name
from cashward.plans.scratch import persist_for_reuse
from cashward.plans.sieve import sieve
from cashward.plans.skew import lookup_join

# Join key between memos and receipts. A row with a null in any of these columns never matches.
MATCH_KEY = [*BOOK_KEY, "party_id", "dist_date", "amount", "notes"]

# Applications have no receipt id, so they are matched to receipts on this key instead.
PAYMENT_KEY = [*BOOK_KEY, "party_id", "dist_date", "doc_number"]

_IS_MATCHABLE = " AND ".join(f"{column} IS NOT NULL" for column in MATCH_KEY)


def filter_open_customer_memos(items: DataFrame) -> DataFrame:
    """Return the open accounts receivable credit memos."""
    return items.filter("side = 'AR' AND doc_type = 'C' AND is_open")


def filter_receipt_memos(items: DataFrame) -> DataFrame:
    """Return the open memos whose note marks them as created from a receipt."""
    return (
        filter_open_customer_memos(items)
        .filter(f"startswith(notes, '{UNAPPLIED_PREFIX}') AND {_IS_MATCHABLE}")
        .selectExpr(*MATCH_KEY, "item_id", "doc_number")
    )


def filter_valid_receipts(receipts: DataFrame) -> DataFrame:
    """Return non-void receipts, each with the note that a memo created from it would have."""
    return (
        receipts.selectExpr("*", f"{RECEIPT_NOTE} AS notes")
        .filter(f"NOT is_void AND {_IS_MATCHABLE}")
        .selectExpr(*MATCH_KEY, "receipt_id")
    )


def find_unapplied_receipt_memos(items: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the open memos that match a receipt, each with the lowest matching receipt id."""
    memos, candidates = _prefilter_match_candidates(items, receipts)
    first_receipts = candidates.groupBy(*MATCH_KEY).agg(
        *named_columns(receipt_id="min(receipt_id)")
    )
    return lookup_join(memos, first_receipts, MATCH_KEY, "item_id").selectExpr(
        *BOOK_KEY,
        "item_id",
        "party_id",
        "doc_number",
        "dist_date",
        "amount",
        "receipt_id",
    )


def find_blocked_books(items: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return books with unapplied receipt memos in any year, counted in ``blocking_memos``."""
    return (
        union_by_name(*_prefilter_match_candidates(items, receipts))
        .groupBy(*MATCH_KEY)
        .agg(*named_columns(memos="count(item_id)", receipts="count(receipt_id)"))
        .filter("memos > 0 AND receipts > 0")
        .groupBy(*BOOK_KEY)
        .agg(*named_columns(blocking_memos="sum(memos)"))
    )


def aggregate_cash_by_payment(
    receipts: DataFrame, applications: DataFrame, items: DataFrame
) -> DataFrame:
    """Sum the cash ``received`` and ``applied`` per customer, date and document number.

    A total is null if no rows contribute to it. An application is attributed to the customer of
    the item it pays. Rows with a null in any selected column are dropped before aggregation.
    """
    received = (
        receipts.selectExpr(*PAYMENT_KEY, "receipt_id", "amount AS received")
        .dropna()
        .distinct()
    )
    cash_applications = filter_active_applications(applications).filter(
        "side = 'AR' AND source_doc_type = 'K'"
    )
    applied = with_item(cash_applications, items, "target", "inner").selectExpr(
        *BOOK_KEY,
        "target_item_party_id AS party_id",
        "dist_date",
        "source_doc_number AS doc_number",
        "target_paid AS applied",
    )
    return (
        union_by_name(received, applied.dropna())
        .groupBy(*PAYMENT_KEY)
        .agg(*named_columns(received="sum(received)", applied="sum(applied)"))
    )


def _prefilter_match_candidates(
    items: DataFrame, receipts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the receipt memos and the receipts that could match them.

    Few receipts share a date and amount with an open memo, so prefiltering avoids shuffling most.
    """
    memos = persist_for_reuse(filter_receipt_memos(items))
    return memos, filter_valid_receipts(
        sieve(receipts, memos, [*BOOK_KEY, "dist_date", "amount"])
    )
