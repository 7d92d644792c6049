"""Record-level checks for documents and applications the adjustment would silently miscount."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashward.functions.documents import (
    IS_INVOICE,
    MATCHES_RECEIPT_NOTE_PATTERN,
    RECEIPT_NOTE,
    UNAPPLIED_PREFIX,
)
from cashward.functions.expressions import (
    ascii_upper,
    explode_matching_labels,
    named_columns,
)
from cashward.functions.money import coalesce_zero
from cashward.ledger import BOOK_KEY, ITEM_KEY, YEAR_KEY
from cashward.operators.applications import with_applied_date, with_item
from cashward.operators.fiscal import join_to_date_spans
from cashward.operators.receipts import (
    MATCH_KEY,
    filter_open_customer_memos,
    find_unapplied_receipt_memos,
)
from cashward.plans.frames import union_by_name
from cashward.plans.scratch import persist_for_reuse
from cashward.plans.sieve import sieve
from cashward.plans.skew import lookup_join, pair_join
from cashward.sources.schemas import export_name_expr

_APPLICATION_ERROR_RULES = {
    "NULL_FIELD": "applied_date IS NULL OR target_paid IS NULL OR is_reversed IS NULL",
    "MISSING_TARGET": "target_found IS NULL",
    "UNKNOWN_TYPE": "(source_doc_type IN ('K', 'C', 'R')) IS NOT TRUE",
    "MISSING_SOURCE": "source_doc_type IN ('C', 'R') AND source_found IS NULL",
    "BEFORE_TARGET": "applied_date < target_item_dist_date",
    "STALE_COPY": (
        "target_found AND NOT (target_doc_type <=> target_item_doc_type"
        " AND target_doc_number <=> target_item_doc_number)"
    ),
}


def application_exceptions(applications: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per non-reversed application and failed validation rule."""
    enriched = with_applied_date(applications.filter("is_reversed IS NOT TRUE"))
    for role in ("target", "source"):
        enriched = with_item(enriched, items, role, "left", origin=applications)
    return enriched.selectExpr(
        *BOOK_KEY,
        "side",
        "application_id",
        f"{explode_matching_labels(_APPLICATION_ERROR_RULES)} AS problem",
        "target_paid",
    )


def cutoff_exceptions(
    items: DataFrame, applications: DataFrame, years: DataFrame
) -> DataFrame:
    """Find records whose two dates straddle a fiscal year boundary.

    The direction is IN if the year contains only the distribution date, and OUT if it contains
    only the document or posting date.
    """

    def unpivot_dates(
        df: DataFrame, table: str, id_col: str, other_date_col: str, amount_col: str
    ) -> DataFrame:
        return df.filter(f"dist_date != {other_date_col}").selectExpr(
            *BOOK_KEY,
            f"{export_name_expr(table)} AS table_name",
            f"{id_col} AS record_id",
            "dist_date AS counted_date",
            f"{other_date_col} AS other_date",
            f"{amount_col} AS amount",
            f"stack(2, 'IN', dist_date, {other_date_col}, 'OUT', {other_date_col}, dist_date)"
            " AS (direction, inside, outside)",
        )

    ar_applications = applications.filter("side = 'AR' AND NOT is_reversed")
    candidates = union_by_name(
        unpivot_dates(items, "items", "item_id", "doc_date", "amount"),
        unpivot_dates(
            ar_applications,
            "applications",
            "application_id",
            "post_date",
            "target_paid",
        ),
    )
    return (
        join_to_date_spans(candidates, years, "inside", "record_id")
        .filter("outside NOT BETWEEN start_date AND end_date")
        .selectExpr(
            *YEAR_KEY,
            "table_name",
            "record_id",
            "direction",
            "counted_date",
            "other_date",
            "amount",
        )
    )


def near_miss_receipt_memos(items: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find open memos that match a receipt's normalized note but fail the exact match.

    Normalization trims surrounding whitespace and upper-cases ASCII letters. The result flags
    which fields differ.
    """

    def normalize_receipt_name(note: str) -> str:
        name_expr = rf"substring(btrim({note}, ' \t\r\n'), {len(UNAPPLIED_PREFIX) + 1})"
        return f"{ascii_upper(name_expr)} AS receipt_name"

    join_key = [*BOOK_KEY, "receipt_name"]
    memos = persist_for_reuse(
        filter_open_customer_memos(items)
        .filter(MATCHES_RECEIPT_NOTE_PATTERN)
        .join(
            find_unapplied_receipt_memos(items, receipts),
            [*BOOK_KEY, "item_id"],
            "left_anti",
        )
        .selectExpr(*MATCH_KEY, "item_id", normalize_receipt_name("notes"))
    )
    non_void_receipts = receipts.filter("is_void IS NOT TRUE").selectExpr(
        *BOOK_KEY,
        "receipt_id",
        "is_void",
        "party_id AS receipt_party_id",
        "dist_date AS receipt_date",
        "amount AS receipt_amount",
        f"{RECEIPT_NOTE} AS receipt_text",
        normalize_receipt_name(RECEIPT_NOTE),
    )
    candidates = persist_for_reuse(sieve(non_void_receipts, memos, join_key).distinct())
    return pair_join(candidates, memos, join_key, "receipt_id", "item_id").selectExpr(
        *BOOK_KEY,
        "item_id",
        "receipt_id",
        "notes = receipt_text AS same_text",
        "(party_id = receipt_party_id) IS TRUE AS same_customer",
        "(dist_date = receipt_date) IS TRUE AS same_date",
        "(amount = receipt_amount) IS TRUE AS same_amount",
        "is_void IS NULL AS void_unknown",
    )


def duplicate_documents(items: DataFrame) -> DataFrame:
    """Find duplicate invoices and vouchers by party, amount and normalized document number.

    The item with the lowest id is the original. Each duplicate is paired only with its original,
    so a group of n matching documents yields n - 1 rows.
    """
    dedup_key = [*BOOK_KEY, "side", "party_id", "amount", "match_number"]
    invoices = (
        items.filter(f"{IS_INVOICE} AND party_id IS NOT NULL AND amount IS NOT NULL")
        .filter("trim(doc_number) != ''")
        .selectExpr("*", f"{ascii_upper('trim(doc_number)')} AS match_number")
    )
    originals = persist_for_reuse(
        invoices.groupBy(*dedup_key)
        .agg(*named_columns(original_item_id="min(item_id)", copies="count(*)"))
        .filter("copies > 1")
    )
    return (
        lookup_join(
            sieve(invoices, originals, dedup_key), originals, dedup_key, "item_id"
        )
        .filter("item_id != original_item_id")
        .selectExpr(
            *ITEM_KEY,
            "original_item_id",
            "party_id",
            "match_number",
            "amount",
            f"{coalesce_zero('if(is_open, amount - paid, NULL)')} AS open_amount",
        )
    )
