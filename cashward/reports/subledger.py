"""Receivables and payables reports for subledger cleanup before a close."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from cashward.functions.documents import IS_BILL, IS_CREDIT, OPEN_BALANCE
from cashward.functions.expressions import date_literal, named_columns
from cashward.functions.money import cast_money, total
from cashward.ledger import SIDE_KEY
from cashward.operators.applications import filter_active_applications, with_item
from cashward.plans.graph import connected_components
from cashward.plans.running import previous_non_null, running_sum, with_running
from cashward.plans.scratch import materialize, persist_for_reuse
from cashward.plans.skew import lookup_join

_PARTY_KEY = [*SIDE_KEY, "party_id"]

_AGE_BUCKETS = {
    "up_to_30": "age <= 30",
    "days_31_60": "age BETWEEN 31 AND 60",
    "days_61_90": "age BETWEEN 61 AND 90",
    "over_90": "age > 90",
    "undated": "age IS NULL",
}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def open_item_aging(items: DataFrame, as_of: date) -> DataFrame:
    """Return each party's open balance, bucketed by document age on ``as_of``."""
    age_expr = f"datediff({date_literal(as_of)}, doc_date)"
    bucket_totals = {
        name: total("balance", condition) for name, condition in _AGE_BUCKETS.items()
    }
    return (
        items.filter("is_open")
        .selectExpr(*_PARTY_KEY, f"{OPEN_BALANCE} AS balance", f"{age_expr} AS age")
        .filter("balance != 0")
        .groupBy(*_PARTY_KEY)
        .agg(
            *named_columns(
                item_count="count(*)", **bucket_totals, total=total("balance")
            )
        )
    )


def credit_application_plan(items: DataFrame) -> DataFrame:
    """Allocate each party's open credits to its open bills, taking both in FIFO order.

    Running totals map bills and credits to cumulative balance intervals. The allocated amount is
    the overlap of a credit's interval with a bill's. Every overlap begins at the start of one of
    the two, so each item only needs to be compared with the preceding item of the opposite type.
    """
    balances = items.filter(
        f"is_open AND ({IS_BILL} OR {IS_CREDIT}) AND amount > paid"
        " AND party_id IS NOT NULL AND dist_date IS NOT NULL"
    ).selectExpr(
        *_PARTY_KEY,
        "item_id",
        "dist_date",
        "amount - paid AS balance",
        f"{IS_CREDIT} AS is_credit",
    )
    intervals = with_running(
        balances,
        _PARTY_KEY,
        ["dist_date", "item_id"],
        credited=running_sum("if(is_credit, balance, NULL)"),
        billed=running_sum("if(is_credit, NULL, balance)"),
    ).selectExpr(
        *_PARTY_KEY,
        "item_id",
        "is_credit",
        "if(is_credit, credited, billed) AS ends_at",
        "ends_at - balance AS begins_at",
    )
    candidate_matches = with_running(
        persist_for_reuse(intervals),
        _PARTY_KEY,
        ["begins_at", "is_credit"],
        credit=previous_non_null("if(is_credit, struct(item_id, ends_at), NULL)"),
        bill=previous_non_null("if(is_credit, NULL, struct(item_id, ends_at))"),
    )
    return (
        candidate_matches.selectExpr("*", "if(is_credit, bill, credit) AS other")
        .filter("other.ends_at > begins_at")
        .selectExpr(
            *SIDE_KEY,
            "if(is_credit, item_id, other.item_id) AS credit_item_id",
            "if(is_credit, other.item_id, item_id) AS bill_item_id",
            "party_id",
            f"{cast_money('least(ends_at, other.ends_at) - begins_at')} AS amount",
        )
    )


def settlement_clusters(items: DataFrame, applications: DataFrame) -> DataFrame:
    """Group items linked by applications into connected components, keyed by minimum item id."""
    item_links = filter_active_applications(applications).filter(
        "source_item_id != target_item_id"
    )
    for role in ("source", "target"):
        item_links = with_item(item_links, items, role, "inner", origin=applications)
    edges = materialize(
        item_links.selectExpr(
            *SIDE_KEY,
            "source_item_id AS one",
            "source_item_dist_date AS one_date",
            "target_item_id AS other",
            "target_item_dist_date AS other_date",
        ).distinct()
    )
    nodes = edges.selectExpr(
        *SIDE_KEY, "stack(2, one, one_date, other, other_date) AS (node, day)"
    )
    members = persist_for_reuse(
        connected_components(edges, SIDE_KEY)
        .join(nodes.dropDuplicates([*SIDE_KEY, "node"]), [*SIDE_KEY, "node"])
        .withColumnRenamed("node", "item_id")
    )
    cluster_key = [*SIDE_KEY, "component"]
    clusters = members.groupBy(*cluster_key).agg(
        *named_columns(
            cluster_id="min(item_id)",
            cluster_size="count(*)",
            first_date="min(day)",
            last_date="max(day)",
        )
    )
    return lookup_join(members, clusters, cluster_key, "item_id").drop(
        "component", "day"
    )


def approx_days_to_settle(items: DataFrame, applications: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of days from booking to cash payment."""
    payments = filter_active_applications(applications).filter(
        "source_doc_type = 'K' AND target_paid > 0"
    )
    quantiles = f"percentile_approx(days, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    return (
        with_item(payments, items, "target", "inner")
        .selectExpr(*SIDE_KEY, "datediff(applied_date, target_item_dist_date) AS days")
        .filter("days IS NOT NULL")
        .groupBy(*SIDE_KEY)
        .agg(*named_columns(payment_count="count(*)", days=quantiles))
        .selectExpr(
            "* EXCEPT (days)",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )
