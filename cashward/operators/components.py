"""Compute the four amounts that convert a year from accrual to cash basis.

``AR_OPEN`` and ``AP_OPEN`` are revenue and expense booked in the year and still unpaid, and are
removed. ``AR_SETTLED`` and ``AP_SETTLED`` were booked earlier and paid in the year, and are added.

``spans`` are fiscal years, or periods for interim figures (see ``join_to_date_spans``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashward.functions.documents import IS_CASH_SOURCE, OPEN_BALANCE, signed_amount
from cashward.functions.expressions import named_columns
from cashward.functions.money import cast_money, total
from cashward.ledger import ITEM_KEY, SIDE_KEY, YEAR_KEY
from cashward.operators.applications import (
    unpivot_applications,
    filter_active_applications,
    with_item,
)
from cashward.operators.fiscal import join_to_date_spans
from cashward.plans.frames import union_by_name
from cashward.plans.skew import bucketed_join, lookup_join, build_skew_sample

COMPONENTS = ("AR_OPEN", "AR_SETTLED", "AP_OPEN", "AP_SETTLED")
COMPONENT_KEY = [*YEAR_KEY, "component"]

IS_OPEN_COMPONENT = "(component IN ('AR_OPEN', 'AP_OPEN'))"
INCOME_EFFECT = "if(component IN ('AR_SETTLED', 'AP_OPEN'), amount, -amount)"

# Aggregates over audit trail rows: one column per component, or open and settled totals per side.
COMPONENT_TOTALS = {
    name.lower(): total("amount", f"component = '{name}'") for name in COMPONENTS
}
OPEN_TOTAL = total("amount", IS_OPEN_COMPONENT)
SETTLED_TOTAL = total("amount", f"NOT {IS_OPEN_COMPONENT}")

# A credit memo in the same span has already reduced that span's income. Applying it to an older
# bill moves no cash, so counting it as settled offsets the memo.
IS_CURRENT_MEMO = "(source_doc_type = 'C' AND source_in_span AND source_item_id > 0)"

_ITEM_ID_COLUMNS = ("source_item_id", "target_item_id")


def select_open_items(items: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the open items distributed in each span, with their ``component`` and ``value``.

    Balances are as of the export, not as of the span's end date.
    """
    return join_to_date_spans(
        items.filter("is_open"), spans, "dist_date", "item_id"
    ).selectExpr("*", "concat(side, '_OPEN') AS component", f"{OPEN_BALANCE} AS value")


def select_settlements(
    applications: DataFrame, items: DataFrame, spans: DataFrame
) -> DataFrame:
    """Return each span's applications to older items, with their ``component`` and ``value``.

    The target may be of any age or type and need not be fully paid. ``source_in_span`` indicates
    whether the source item exists and was distributed in the same span.
    """
    dated_items = items.filter("dist_date IS NOT NULL")
    in_span, skew_sample = _join_applications_to_spans(applications, spans)
    with_targets = with_item(
        in_span, dated_items, "target", "inner", origin=skew_sample
    )
    settlements = with_targets.filter("target_item_dist_date < start_date")
    return with_item(
        settlements, dated_items, "source", "left", origin=skew_sample
    ).selectExpr(
        "*",
        "(source_item_dist_date BETWEEN start_date AND end_date) IS TRUE AS source_in_span",
        "concat(side, '_SETTLED') AS component",
        f"if({IS_CASH_SOURCE} OR {IS_CURRENT_MEMO}, target_paid, NULL) AS value",
    )


def prior_year_applications(
    applications: DataFrame, items: DataFrame, years: DataFrame
) -> DataFrame:
    """List each year's settlements, including the source item only if it belongs to that year."""
    return select_settlements(applications, items, years).selectExpr(
        *YEAR_KEY,
        "side",
        "application_id",
        "applied_date",
        "source_doc_type",
        "target_paid",
        "target_item_id",
        "target_item_dist_date AS target_dist_date",
        "if(source_in_span, source_item_id, NULL) AS source_item_id",
        "if(source_in_span, source_item_doc_date, NULL) AS source_doc_date",
    )


def aggregate_components(records: DataFrame, **extra_aggs: str) -> DataFrame:
    """Sum open items or settlements per year and component, along with any ``extra_aggs``."""
    return records.groupBy(*COMPONENT_KEY).agg(
        *named_columns(amount=total("value"), **extra_aggs)
    )


def compute_open_balances(items: DataFrame, years: DataFrame) -> DataFrame:
    """Compute ``AR_OPEN`` and ``AP_OPEN`` for every year with open items on that side."""
    return aggregate_components(select_open_items(items, years))


def prior_year_settled(
    applications: DataFrame, items: DataFrame, years: DataFrame
) -> DataFrame:
    """Compute ``AR_SETTLED`` and ``AP_SETTLED`` for every year with settlements on that side."""
    return compute_settled_totals(applications, items, years).drop("application_count")


def compute_settled_totals(
    applications: DataFrame, items: DataFrame, years: DataFrame
) -> DataFrame:
    """Compute each year's settled ``amount`` and ``application_count`` with a single items join.

    Only a credit memo's value depends on its source item, so memos are exploded into a target row
    and a source row and regrouped after the join. All other applications are summed directly.
    """
    in_year, skew_sample = _join_applications_to_spans(applications, years)
    is_memo = "(source_doc_type = 'C' AND source_item_id > 0)"
    item_ids = (
        f"if({is_memo}, array(target_item_id, source_item_id), array(target_item_id))"
    )
    explode_item_ids = f"posexplode({item_ids}) AS (end, item_id)"
    joined = bucketed_join(
        in_year.selectExpr("*", explode_item_ids),
        items.selectExpr(*ITEM_KEY, "dist_date AS booked"),
        ITEM_KEY,
        "application_id",
        origin=skew_sample.selectExpr("*", explode_item_ids),
    )
    return (
        joined.filter(
            "if(end = 0, booked < start_date, booked BETWEEN start_date AND end_date)"
        )
        .selectExpr(
            *YEAR_KEY,
            "concat(side, '_SETTLED') AS component",
            f"if({is_memo}, application_id, NULL) AS memo_id",
            "end = 0 AS is_target",
            f"if(end = 0 AND ({IS_CASH_SOURCE} OR {is_memo}), target_paid, NULL) AS value",
        )
        .groupBy(*COMPONENT_KEY, "memo_id")
        .agg(
            *named_columns(
                value="sum(value)", targets="count_if(is_target)", ends="count(*)"
            )
        )
        .filter("targets > 0")
        .groupBy(*COMPONENT_KEY)
        .agg(
            *named_columns(
                amount=total("value", "memo_id IS NULL OR ends > targets"),
                application_count="sum(targets)",
            )
        )
    )


def build_year_end_movements(
    items: DataFrame, applications: DataFrame, years: DataFrame
) -> DataFrame:
    """Build rows that sum, per year and side, to the unpaid balance ``at_year_end`` and ``at_export``.

    Each bill or credit memo in the year adds its full amount, and each application to it dated on
    or before year end subtracts the amount applied.
    """
    signed_items = items.filter(f"{signed_amount('amount')} IS NOT NULL")
    booked_items = join_to_date_spans(signed_items, years, "dist_date", "item_id")
    applied_by_year_end = lookup_join(
        unpivot_applications(applications), booked_items, ITEM_KEY, "application_id"
    ).filter("as_source = (doc_type = 'C') AND applied_date <= end_date")
    return union_by_name(
        booked_items.selectExpr(
            *YEAR_KEY,
            "side",
            f"{signed_amount('amount')} AS at_year_end",
            f"if(is_open, {OPEN_BALANCE}, NULL) AS at_export",
        ),
        applied_by_year_end.selectExpr(
            *YEAR_KEY, "side", f"{signed_amount('-target_paid')} AS at_year_end"
        ),
    )


def build_audit_trail(
    items: DataFrame, applications: DataFrame, spans: DataFrame
) -> DataFrame:
    """Return one row per item or application that adds a nonzero ``amount`` to a span's component.

    Rows keep the span's columns. For a settlement, ``record_id`` is the application id and the
    item columns describe its target.
    """
    detail_cols = ("party_id", "doc_type", "doc_number", "dist_date")
    common_cols = (*spans.columns, "side", "component", "value AS amount")
    open_items = select_open_items(items, spans).selectExpr(
        *common_cols, "item_id AS record_id", "item_id", *detail_cols
    )
    settlements = select_settlements(applications, items, spans).selectExpr(
        *common_cols,
        "application_id AS record_id",
        "target_item_id AS item_id",
        *(f"target_item_{column} AS {column}" for column in detail_cols),
    )
    return open_items.unionByName(settlements).filter("amount != 0")


def build_audit_trail_report(
    items: DataFrame, applications: DataFrame, years: DataFrame
) -> DataFrame:
    """Build the audit trail report, the tabular equivalent of an entry's notes."""
    return build_audit_trail(items, applications, years).selectExpr(
        *COMPONENT_KEY,
        "record_id",
        "item_id",
        "party_id",
        "doc_type",
        "doc_number",
        "dist_date",
        f"{cast_money('amount')} AS amount",
    )


def compute_year_amounts(
    items: DataFrame, applications: DataFrame, years: DataFrame
) -> DataFrame:
    """Pivot the four component amounts into columns for each year with a nonzero contribution."""
    open_amounts = select_open_items(items, years).selectExpr(
        *COMPONENT_KEY, "value AS amount"
    )
    amounts = union_by_name(
        open_amounts, prior_year_settled(applications, items, years)
    ).filter("amount != 0")
    return amounts.groupBy(*YEAR_KEY).agg(*named_columns(**COMPONENT_TOTALS))


def _join_applications_to_spans(
    applications: DataFrame, spans: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return active applications joined to spans, and a skew sample shared with later joins."""
    active = filter_active_applications(applications)
    keys = active.select(
        *SIDE_KEY,
        "application_id",
        "applied_date",
        "source_doc_type",
        *_ITEM_ID_COLUMNS,
    )
    skew_sample = build_skew_sample(keys, *SIDE_KEY, "application_id")
    return (
        join_to_date_spans(
            active, spans, "applied_date", "application_id", origin=skew_sample
        ),
        skew_sample,
    )
