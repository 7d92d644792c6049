"""Detect anomalous journal entries around each year end, relative to their book's usual postings.

An entry is described by a pattern (its main debit and credit account, and whether it is manual), a
log amount (``size``) and a few risk indicators. Their distributions are estimated per book. The
anomaly score is a sum of negative log probabilities, so the components are comparable and the
largest can be reported as the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashward.functions.documents import IS_INCOME_ACCOUNT, UNSET_ACCOUNT
from cashward.functions.entry_numbers import IS_ADJUSTMENT
from cashward.functions.expressions import first_matching_label, named_columns
from cashward.functions.money import CREDIT_TOTAL, total
from cashward.ledger import BOOK_KEY, SERIES_KEY, YEAR_KEY, Ledger
from cashward.operators.accounts import with_accounts
from cashward.operators.fiscal import join_to_date_spans
from cashward.plans.scratch import materialize
from cashward.plans.skew import lookup_join

_PATTERN_KEY = ["debit_account_id", "credit_account_id", "is_manual"]

# Aggregates over an entry's lines. The rarer an indicator is in the book, the higher it scores.
_RISK_INDICATORS = {
    "entered_late": "max(datediff(created_at, dist_date)) > 30",
    "entered_at_night": "bool_or(hour(created_at) NOT BETWEEN 6 AND 21)",
    "faulty": "bool_or(amount IS NULL OR is_known_account IS NULL) OR sum(amount) != 0",
}

# Pseudo-count that shrinks the size statistics of rare patterns towards their book's.
_PRIOR_WEIGHT = 3
# Variance floor, which avoids infinite scores when all of a book's entries have the same size.
_MIN_VARIANCE = 0.05

# Use leave-one-out pattern statistics so that a large outlier cannot mask itself.
_SMOOTHED_COUNT = f"(entries - 1 + {_PRIOR_WEIGHT})"
_EXPECTED_SIZE = f"(size_sum - size + {_PRIOR_WEIGHT} * size_mean) / {_SMOOTHED_COUNT}"
_EXPECTED_SQUARED_SIZE = (
    f"(square_sum - square + {_PRIOR_WEIGHT} * square_mean) / {_SMOOTHED_COUNT}"
)
_VARIANCE = (
    f"greatest({_EXPECTED_SQUARED_SIZE} - pow({_EXPECTED_SIZE}, 2), {_MIN_VARIANCE}D)"
)

_ANOMALY_SCORES = {
    "RARE_ACCOUNTS": "ln(commonest_pattern / entries)",
    "UNUSUAL_AMOUNT": f"pow(size - {_EXPECTED_SIZE}, 2) / (2 * {_VARIANCE})",
    **{
        indicator.upper(): f"if({indicator}, -ln({indicator}_mean), 0)"
        for indicator in _RISK_INDICATORS
    },
}


def unusual_journal_entries(
    ledger: Ledger, days_before: int = 30, days_after: int = 15, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` highest-scoring entries dated near each year end of each book.

    Cash-basis adjustments are excluded from both the statistics and the ranking.
    """
    entries_df = materialize(_summarize_entries(ledger))
    year_end_spans_df = ledger.years.selectExpr(
        *YEAR_KEY,
        f"end_date - {days_before} AS start_date",
        f"end_date + {days_after} AS end_date",
    )
    candidates_df = join_to_date_spans(
        entries_df, year_end_spans_df, "entry_date", "sequence"
    )
    score_columns = {reason: f"{reason.lower()}_score" for reason in _ANOMALY_SCORES}
    max_score = f"greatest({', '.join(score_columns.values())})"
    main_reason = first_matching_label(
        {reason: f"{column} = {max_score}" for reason, column in score_columns.items()}
    )
    total_score = f"round({' + '.join(score_columns.values())}, 6)"
    rank = "row_number() OVER (PARTITION BY book_id, year_id ORDER BY score DESC, sequence)"
    entry_columns = ("sequence", "entry_date", *_PATTERN_KEY, "amount", "income_effect")
    return (
        lookup_join(
            candidates_df,
            _compute_pattern_stats(entries_df),
            [*BOOK_KEY, *_PATTERN_KEY],
            "sequence",
            origin=entries_df,
        )
        .selectExpr(
            "*",
            *(
                f"{_ANOMALY_SCORES[reason]} AS {column}"
                for reason, column in score_columns.items()
            ),
        )
        .selectExpr(
            *YEAR_KEY,
            *entry_columns,
            f"{total_score} AS score",
            f"{main_reason} AS reason",
        )
        .selectExpr(*YEAR_KEY, f"{rank} AS position", *entry_columns, "score", "reason")
        .filter(f"position <= {top_n}")
    )


def _summarize_entries(ledger: Ledger) -> DataFrame:
    """Return one row per non-adjustment series. Unknown accounts share an id to bound cardinality."""
    account_sql = f"if(is_known_account, account_id, {UNSET_ACCOUNT})"

    def main_account_sql(amount: str) -> str:
        # Break ties between accounts with a sub-cent hash term. A numeric ordering keeps this
        # full-ledger aggregation a hash aggregate with codegen; a struct would force a sort.
        return f"max_by({account_sql}, coalesce(double({amount}), 0) + hash({account_sql}) * 1e-12)"

    return (
        with_accounts(
            ledger.gl_lines.filter(f"NOT {IS_ADJUSTMENT}"), ledger.accounts, "left"
        )
        .groupBy(*SERIES_KEY)
        .agg(
            *named_columns(
                entry_date="min(dist_date)",
                debit_account_id=main_account_sql("-amount"),
                credit_account_id=main_account_sql("amount"),
                is_manual="bool_or(source <=> 'G/L')",
                amount=f"greatest({CREDIT_TOTAL}, {total('-amount', 'amount < 0')})",
                income_effect=total("amount", IS_INCOME_ACCOUNT),
                **{
                    indicator: f"({condition}) IS TRUE"
                    for indicator, condition in _RISK_INDICATORS.items()
                },
            )
        )
        .selectExpr("*", "log1p(amount) AS size", "size * size AS square")
    )


def _compute_pattern_stats(entries_df: DataFrame) -> DataFrame:
    """Compute ``entries`` and ``<x>_sum`` per book and pattern, plus the book-level ``<x>_mean``."""
    measures = ["size", "square", *_RISK_INDICATORS]
    sums = {f"{measure}_sum": f"sum(double({measure}))" for measure in measures}
    book_window = "OVER (PARTITION BY book_id)"
    means = (
        f"sum({x}_sum) {book_window} / sum(entries) {book_window} AS {x}_mean"
        for x in measures
    )
    return (
        entries_df.groupBy(*BOOK_KEY, *_PATTERN_KEY)
        .agg(*named_columns(entries="count(*)", **sums))
        .selectExpr("*", f"max(entries) {book_window} AS commonest_pattern", *means)
    )
