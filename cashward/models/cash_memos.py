"""Classify open credit memos that represent cash but have no receipt note.

Memos whose notes reference a receipt are the positive examples. The features come from matching
memos to unapplied cash and do not use the notes, so the model can recognise the same pattern when
the note is missing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from cashward.functions.documents import MATCHES_RECEIPT_NOTE_PATTERN
from cashward.functions.expressions import date_literal, named_columns
from cashward.ledger import BOOK_KEY, Ledger
from cashward.models.logistic import (
    ModelResult,
    area_under_roc,
    fit_logistic_regression,
)
from cashward.operators.receipts import aggregate_cash_by_payment
from cashward.plans.scratch import materialize
from cashward.plans.skew import lookup_join

# Each feature lists the keys for matching a memo to unapplied cash in the same book; any one match
# sets it. Dates at most a week apart share a 14-day bucket in one of two staggered bucketings.
_MATCH_FEATURE_KEYS = {
    "same_cash": ["party_id, dist_date, amount"],
    "same_customer_and_day": ["party_id, dist_date"],
    "same_day_and_amount": ["dist_date, amount"],
    "same_amount_days_apart": [
        "party_id, amount, 0, floor(unix_date(dist_date) / 14)",
        "party_id, amount, 7, floor((unix_date(dist_date) + 7) / 14)",
    ],
}


def classify_cash_memos(ledger: Ledger, cutoff: date) -> ModelResult:
    """Score each open memo without a receipt note and return it with its match features.

    The model is trained on memos up to ``cutoff`` and evaluated on later ones. Cash memos without
    a note are labelled as allowances in training, so ``probability`` is biased low.
    """
    memos_df = materialize(_build_memo_features(ledger))
    is_training = f"dist_date <= {date_literal(cutoff)}"
    features = [f"int({feature})" for feature in _MATCH_FEATURE_KEYS]
    probability_sql = fit_logistic_regression(
        memos_df.filter(is_training), features, "int(names_receipt)"
    )
    scored_df = memos_df.selectExpr("*", f"{probability_sql} AS probability")
    metrics = {
        "area_under_roc": area_under_roc(
            scored_df.filter(f"NOT {is_training}"), "names_receipt"
        )
    }
    predictions_df = scored_df.filter("is_open AND NOT names_receipt").selectExpr(
        "* EXCEPT (is_open, names_receipt)", "probability > 0.5 AS likely_cash"
    )
    return ModelResult(predictions_df, metrics)


def _build_memo_features(ledger: Ledger) -> DataFrame:
    """Add match flags to all customer credit memos, without joining to individual receipts."""
    memo_columns = [
        *BOOK_KEY,
        "item_id",
        "party_id",
        "doc_number",
        "dist_date",
        "amount",
        "is_open",
    ]
    memos_df = ledger.items.filter("side = 'AR' AND doc_type = 'C'").selectExpr(
        *memo_columns, f"{MATCHES_RECEIPT_NOTE_PATTERN} IS TRUE AS names_receipt"
    )
    # Cast to the memo amount's type: equal amounts only hash equally if their types match.
    unapplied_amount = f"try_cast(received - coalesce(applied, 0) AS {dict(memos_df.dtypes)['amount']})"
    unapplied_df = (
        aggregate_cash_by_payment(ledger.receipts, ledger.applications, ledger.items)
        .selectExpr(*BOOK_KEY, "party_id", "dist_date", f"{unapplied_amount} AS amount")
        .filter("amount > 0")
    )
    join_key = [*BOOK_KEY, "clue", "agreed"]
    payment_counts_df = (
        _explode_match_keys(unapplied_df)
        .groupBy(*join_key)
        .agg(*named_columns(payments="count(*)"))
    )
    flags = {
        name: f"bool_or(clue = '{name}' AND payments IS NOT NULL)"
        for name in _MATCH_FEATURE_KEYS
    }
    return (
        lookup_join(
            _explode_match_keys(memos_df),
            payment_counts_df,
            join_key,
            "item_id",
            "left",
        )
        .groupBy(*memos_df.columns)
        .agg(*named_columns(**flags))
    )


def _explode_match_keys(df: DataFrame) -> DataFrame:
    """Explode to one row per match key, with its feature name (``clue``) and hash (``agreed``)."""
    key_structs = ", ".join(
        f"struct('{feature}' AS clue, xxhash64({key_columns}) AS agreed)"
        for feature, match_keys in _MATCH_FEATURE_KEYS.items()
        for key_columns in match_keys
    )
    return df.selectExpr("*", f"inline(array({key_structs}))")
