"""Predict which invoices will not be paid in full on time and may still be open at year end."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from cashward.functions.expressions import date_literal
from cashward.ledger import ITEM_KEY, SIDE_KEY
from cashward.models.invoices import build_invoice_payment_totals, clamped_ratio_sql
from cashward.models.logistic import (
    ModelResult,
    area_under_roc,
    fit_logistic_regression,
)
from cashward.plans.running import RunningColumn, running_sum, with_running
from cashward.plans.scratch import materialize, persist_for_reuse

# Outcomes tracked for each past invoice, both in [0, 1]: whether it was paid late, and the
# fraction paid halfway through the payment window.
_PAYMENT_BEHAVIOURS = ("slow", "early")

# Short histories are noisy, so a book's mean is shrunk towards 0.5 and a party's towards its
# book's mean. The weights are pseudo-counts of invoices.
_BOOK_PRIOR_WEIGHT = 10
_PARTY_PRIOR_WEIGHT = 4

_MEAN_COLUMNS = [
    f"{level}_{behaviour}_mean"
    for behaviour in _PAYMENT_BEHAVIOURS
    for level in ("book", "party")
]
_FEATURES = ["log10(amount)", *(f"ln({mean} / (1 - {mean}))" for mean in _MEAN_COLUMNS)]


def predict_slow_payment(
    items_df: DataFrame,
    applications_df: DataFrame,
    cutoff: date,
    as_of: date,
    days: int = 90,
) -> ModelResult:
    """Predict the ``probability`` that each invoice after ``cutoff`` is unpaid after ``days`` days.

    The model trains on outcomes known by ``cutoff``. Its features are the invoice amount and the
    payment history of the party and the book up to the previous day. ``is_slow`` is the actual
    outcome, or null if the payment window has not ended by ``as_of``.
    """
    due_date = f"dist_date + {days}"
    halfway_date = f"dist_date + {days // 2}"
    outcomes_df = build_invoice_payment_totals(
        items_df, applications_df, in_time=due_date, soon=halfway_date
    ).selectExpr(
        "* EXCEPT (in_time, soon)",
        "int(in_time < amount) AS slow",
        f"{clamped_ratio_sql('soon', 'amount')} AS early",
        f"{due_date} AS known_on",
    )
    invoices_df = materialize(_with_payment_history(persist_for_reuse(outcomes_df)))
    training_df = invoices_df.filter(f"known_on <= {date_literal(cutoff)}")
    probability_sql = fit_logistic_regression(training_df, _FEATURES, label="slow")
    predictions_df = invoices_df.filter(
        f"dist_date > {date_literal(cutoff)}"
    ).selectExpr(
        *ITEM_KEY,
        f"if(known_on <= {date_literal(as_of)}, slow = 1, NULL) AS is_slow",
        f"{probability_sql} AS probability",
    )
    return ModelResult(
        predictions_df, {"area_under_roc": area_under_roc(predictions_df, "is_slow")}
    )


def _with_payment_history(invoices_df: DataFrame) -> DataFrame:
    """Add smoothed book-level and party-level means of the outcomes known before each invoice.

    Each invoice produces two events: one when it is booked and one when its outcome is known.
    """
    events_df = invoices_df.selectExpr(
        "*",
        # An invoice without a party gets its own partition and falls back to its book's mean.
        "party_id IS NULL AS is_anonymous",
        "coalesce(party_id, item_id) AS payer",
        "stack(2, dist_date, false, known_on, true) AS (day, is_outcome)",
    )
    party_key = [*SIDE_KEY, "is_anonymous", "payer"]
    order_by = ["day", "is_outcome", "item_id"]
    book_history_df = with_running(
        events_df, SIDE_KEY, order_by, **_build_history_columns("book")
    )
    party_history_df = with_running(
        persist_for_reuse(book_history_df),
        party_key,
        order_by,
        **_build_history_columns("party"),
    )
    mean_exprs = []
    for behaviour in _PAYMENT_BEHAVIOURS:
        mean_exprs.append(
            _smoothed_mean_sql(
                "book", behaviour, towards="0.5D", weight=_BOOK_PRIOR_WEIGHT
            )
        )
        mean_exprs.append(
            _smoothed_mean_sql(
                "party", behaviour, f"book_{behaviour}_mean", weight=_PARTY_PRIOR_WEIGHT
            )
        )
    return party_history_df.filter("NOT is_outcome").selectExpr(
        *invoices_df.columns, *mean_exprs
    )


def _build_history_columns(level: str) -> dict[str, RunningColumn]:
    sums = {
        f"{level}_{behaviour}": running_sum(f"if(is_outcome, {behaviour}, 0)")
        for behaviour in _PAYMENT_BEHAVIOURS
    }
    return {f"{level}_known": running_sum("int(is_outcome)"), **sums}


def _smoothed_mean_sql(level: str, behaviour: str, towards: str, weight: int) -> str:
    mean_sql = (
        f"({level}_{behaviour} + {weight} * {towards}) / ({level}_known + {weight})"
    )
    return f"{mean_sql} AS {level}_{behaviour}_mean"
