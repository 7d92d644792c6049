"""Breakdowns of each year's adjustment by document type, account, party and year of origin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashward.functions.documents import IS_INCOME_ACCOUNT, UNSET_ACCOUNT
from cashward.functions.expressions import first_matching_label, named_columns
from cashward.functions.money import cast_money, total
from cashward.ledger import BOOK_KEY, SIDE_KEY, YEAR_KEY, Ledger
from cashward.operators.accounts import with_accounts
from cashward.operators.components import (
    COMPONENT_KEY,
    INCOME_EFFECT,
    OPEN_TOTAL,
    SETTLED_TOTAL,
    build_audit_trail,
    select_settlements,
)
from cashward.operators.fiscal import get_cash_basis_years
from cashward.plans.running import group_sum, running_sum, with_running
from cashward.plans.scratch import persist_for_reuse
from cashward.plans.sieve import sieve

# 2^14 registers give a standard error of 0.8%; low-cardinality sketches stay small and exact.
_SKETCH_BITS = 14


def adjustment_rollup(ledger: Ledger) -> DataFrame:
    """Roll up each book's income effect, with subtotals by year, component and document type."""
    rollup_keys = [*COMPONENT_KEY, "doc_type"]
    level_expr = first_matching_label(
        {
            "BOOK": "grouping(year_id) = 1",
            "YEAR": "grouping(component) = 1",
            "COMPONENT": "grouping(doc_type) = 1",
        },
        otherwise="DOC_TYPE",
    )
    return (
        _build_audit_trail(ledger)
        .groupingSets(
            [rollup_keys[: depth + 1] for depth in range(len(rollup_keys))],
            *rollup_keys,
        )
        .agg(
            *named_columns(
                level=level_expr,
                record_count="count(*)",
                income_effect=total(INCOME_EFFECT),
            )
        )
        .selectExpr(
            *BOOK_KEY, "level", *rollup_keys[1:], "record_count", "income_effect"
        )
    )


def adjustment_by_account(ledger: Ledger) -> DataFrame:
    """Attribute each document in the adjustment to the income account it was booked on.

    That is the account of the document's largest revenue or expense line, or -1 if it has none.
    Document numbers are not unique, so both sides are aggregated per document before the join.
    """
    document_key = [*BOOK_KEY, "side", "doc_number", "dist_date"]
    side_expr = first_matching_label(
        {
            "AR": "source = 'A/R' AND account_type = 'R'",
            "AP": "source = 'A/P' AND account_type = 'E'",
        }
    )
    documents_df = persist_for_reuse(
        _build_audit_trail(ledger)
        .groupBy(*document_key, "year_id")
        .agg(
            *named_columns(records="count(*)", removed=OPEN_TOTAL, added=SETTLED_TOTAL)
        )
    )
    income_lines_df = (
        with_accounts(ledger.gl_lines, ledger.accounts.filter(IS_INCOME_ACCOUNT))
        .selectExpr("*", f"{side_expr} AS side")
        .filter("side IS NOT NULL AND amount IS NOT NULL")
    )
    document_accounts_df = (
        sieve(income_lines_df, documents_df, document_key)
        .groupBy(*document_key)
        .agg(
            *named_columns(
                booked_on="min_by(account_id, struct(-abs(amount), line_id))"
            )
        )
    )
    return (
        documents_df.join(document_accounts_df, document_key, "left")
        .selectExpr("*", f"coalesce(booked_on, {UNSET_ACCOUNT}) AS account_id")
        .groupBy(*YEAR_KEY, "side", "account_id")
        .agg(
            *named_columns(
                record_count="sum(records)",
                removed=total("removed"),
                added=total("added"),
            )
        )
    )


def top_parties_by_component(ledger: Ledger, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` customers or vendors in each component by absolute amount.

    The component total is included as an extra row that ranks first. This way the audit trail is
    read only once, and each task applies the top-N limit before the window shuffle.
    """
    party_key = [*COMPONENT_KEY, "party_id"]
    partition_clause = f"PARTITION BY {', '.join(COMPONENT_KEY)}"
    rank_expr = f"row_number() OVER ({partition_clause} ORDER BY is_total DESC, abs(amount) DESC, party_id)"
    return (
        _build_audit_trail(ledger)
        .groupingSets([party_key, COMPONENT_KEY], *party_key)
        .agg(
            *named_columns(
                is_total="grouping(party_id) = 1",
                amount=total("amount"),
                records="count(*)",
            )
        )
        .filter("is_total OR party_id IS NOT NULL AND amount != 0")
        .selectExpr("*", f"{rank_expr} AS rank")
        .filter(f"rank <= {top_n + 1}")
        .selectExpr(
            "*", f"max(if(is_total, amount, NULL)) OVER ({partition_clause}) AS whole"
        )
        .filter("NOT is_total")
        .selectExpr(
            *COMPONENT_KEY,
            "rank - 1 AS position",
            "party_id",
            "amount",
            "records AS record_count",
            "whole AS component_amount",
        )
    )


def settlement_vintages(ledger: Ledger) -> DataFrame:
    """Split each settled amount by the year in which its documents were booked.

    Documents flagged ``before_first_year`` are added to income without ever having been removed.
    Settlements are pre-aggregated by day, which keeps the range join small for even the largest book.
    """
    daily_key = [*COMPONENT_KEY, "booked_on", "before_first_year"]
    daily_df = (
        select_settlements(
            ledger.applications, ledger.items, get_cash_basis_years(ledger)
        )
        .filter("value != 0")
        .selectExpr(
            *COMPONENT_KEY,
            "value",
            "target_item_dist_date AS booked_on",
            "target_item_dist_date < first_start AS before_first_year",
        )
        .groupBy(*daily_key)
        .agg(*named_columns(applications="count(*)", amount="sum(value)"))
    )
    origin_years_df = ledger.years.selectExpr(
        "book_id AS origin_book_id", "year_id AS origin_id", "start_date", "end_date"
    )
    join_condition = F.expr(
        "book_id = origin_book_id AND booked_on BETWEEN start_date AND end_date"
    )
    return (
        daily_df.join(origin_years_df, join_condition, "left")
        .groupBy(*daily_df.columns)
        .agg(
            *named_columns(
                origin_year_id="max_by(origin_id, struct(start_date, origin_id))"
            )
        )
        .groupBy(*COMPONENT_KEY, "origin_year_id", "before_first_year")
        .agg(
            *named_columns(
                application_count="sum(applications)", amount=total("amount")
            )
        )
    )


def uncounted_settlements(ledger: Ledger) -> DataFrame:
    """Summarize, by reason, the settlements of earlier documents excluded from the adjustment."""
    reason_expr = first_matching_label(
        {
            "AP_DEPOSIT": "source_doc_type = 'R'",
            "MEMO_ID_NOT_POSITIVE": "source_doc_type = 'C' AND source_in_span",
            "MEMO_NOT_OF_YEAR": "source_doc_type = 'C'",
        },
        otherwise="UNKNOWN_TYPE",
    )
    return (
        select_settlements(
            ledger.applications, ledger.items, get_cash_basis_years(ledger)
        )
        .filter("target_paid != 0 AND value IS NULL")
        .selectExpr(*YEAR_KEY, "side", f"{reason_expr} AS reason", "target_paid")
        .groupBy(*YEAR_KEY, "side", "reason")
        .agg(*named_columns(application_count="count(*)", amount=total("target_paid")))
    )


def adjustment_audit_sample(ledger: Ledger, sample_size: int = 10) -> DataFrame:
    """Return a deterministic monetary-unit sample of each year's documents.

    The year's cumulative absolute amount is divided into ``sample_size`` equal intervals. The cent
    at each interval's midpoint is selected, so larger documents are more likely to be sampled.
    """
    cumulative_df = with_running(
        persist_for_reuse(
            _build_audit_trail(ledger).selectExpr(*COMPONENT_KEY, "record_id", "amount")
        ),
        YEAR_KEY,
        ["component", "record_id"],
        reach=running_sum("abs(amount)"),
        length=group_sum("abs(amount)"),
    )

    def count_samples_up_to(offset: str) -> str:
        # Sample k is at (2k - 1) * length / (2 * sample_size); integer division keeps it exact.
        return f"(({offset}) * {2 * sample_size} + length) DIV (2 * length)"

    hits_expr = f"int({count_samples_up_to('reach')} - {count_samples_up_to('reach - abs(amount)')})"
    return cumulative_df.selectExpr(
        *COMPONENT_KEY,
        "record_id",
        f"{cast_money('amount')} AS amount",
        f"{hits_expr} AS hits",
    ).filter("hits > 0")


def approx_affected_parties(ledger: Ledger) -> DataFrame:
    """Estimate the distinct parties in the adjustments, per year and overall (null ``year_id``).

    A HyperLogLog sketch is built per year, and the sketches are merged for the book-level count.
    """
    return (
        _build_audit_trail(ledger)
        .filter("party_id IS NOT NULL")
        .groupBy(*SIDE_KEY, "year_id")
        .agg(
            *named_columns(
                records="count(*)", parties=f"hll_sketch_agg(party_id, {_SKETCH_BITS})"
            )
        )
        .groupingSets([[*SIDE_KEY, "year_id"], SIDE_KEY], *SIDE_KEY, "year_id")
        .agg(
            *named_columns(
                record_count="sum(records)",
                party_count="hll_sketch_estimate(hll_union_agg(parties))",
            )
        )
    )


def _build_audit_trail(ledger: Ledger) -> DataFrame:
    return build_audit_trail(
        ledger.items, ledger.applications, get_cash_basis_years(ledger)
    )
