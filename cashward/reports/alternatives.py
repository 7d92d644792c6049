"""What-if reports that correct the two most common distortions of the adjustment."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashward.functions.expressions import named_columns
from cashward.functions.money import total
from cashward.ledger import BOOK_KEY, YEAR_KEY, Ledger
from cashward.operators.components import (
    COMPONENT_KEY,
    COMPONENT_TOTALS,
    select_open_items,
    select_settlements,
    build_year_end_movements,
)
from cashward.operators.fiscal import get_cash_basis_years
from cashward.operators.journal import build_journal_lines
from cashward.operators.policy import get_stored_policy
from cashward.operators.receipts import (
    filter_open_customer_memos,
    find_unapplied_receipt_memos,
)
from cashward.plans.frames import union_by_name
from cashward.plans.scratch import materialize, persist_for_reuse
from cashward.plans.sieve import sieve
from cashward.plans.skew import lookup_join


def year_end_journal_lines(ledger: Ledger) -> DataFrame:
    """Build each year's journal entry as of year end, regardless of when the year is closed.

    The standard entry removes amounts unpaid at export time. This one removes amounts unpaid at
    year end, so a payment made in between is not counted as income in both years.
    """
    years_df = get_cash_basis_years(ledger)
    unpaid_df = build_year_end_movements(
        ledger.items, ledger.applications, years_df
    ).selectExpr(
        *YEAR_KEY, "concat(side, '_OPEN') AS component", "at_year_end AS amount"
    )
    settled_df = select_settlements(ledger.applications, ledger.items, years_df)
    totals_df = (
        union_by_name(
            unpaid_df, settled_df.selectExpr(*COMPONENT_KEY, "value AS amount")
        )
        .groupBy(*YEAR_KEY)
        .agg(*named_columns(**COMPONENT_TOTALS))
    )
    return build_journal_lines(
        totals_df, ledger.years, get_stored_policy(ledger.settings)
    )


def unblocking_effect(ledger: Ledger) -> DataFrame:
    """Compute each year's income change if the memos blocking its book are rebooked as deposits.

    A deposit counts as income only once applied. The memos' ``unapplied_cash`` is therefore removed
    from the year of receipt, and the amounts they settled in later years (``applied_later``) are
    added to those years.
    """
    years_df = get_cash_basis_years(ledger)
    blocking_df = find_unapplied_receipt_memos(ledger.items, ledger.receipts)
    memos_df = materialize(
        filter_open_customer_memos(ledger.items)
        .drop("notes")
        .join(blocking_df, [*BOOK_KEY, "item_id"], "semi")
    )
    join_keys = [*BOOK_KEY, "source_item_id"]
    memo_keys_df = memos_df.selectExpr(*BOOK_KEY, "item_id AS source_item_id")
    credits_df = ledger.applications.filter("side = 'AR' AND source_doc_type = 'C'")
    memo_applications_df = persist_for_reuse(
        lookup_join(
            sieve(credits_df, memo_keys_df, join_keys),
            memo_keys_df,
            join_keys,
            "application_id",
        )
    )
    uncounted_df = select_settlements(
        memo_applications_df, ledger.items, years_df
    ).filter("value IS NULL AND target_paid != 0")
    return (
        union_by_name(
            select_open_items(memos_df, years_df).selectExpr(
                *YEAR_KEY, "item_id", "-value AS unapplied"
            ),
            uncounted_df.selectExpr(*YEAR_KEY, "target_paid"),
        )
        .groupBy(*YEAR_KEY)
        .agg(
            *named_columns(
                memo_count="count(item_id)",
                unapplied_cash=total("unapplied"),
                applied_later=total("target_paid"),
            )
        )
        .selectExpr("*", "applied_later - unapplied_cash AS income_change")
    )
