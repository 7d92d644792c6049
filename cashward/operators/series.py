"""Look up series (groups of lines that share a sequence) and validate them for posting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cashward.functions.bitsets import bit_mask, is_bit_set, word_index
from cashward.functions.documents import is_unset
from cashward.functions.expressions import first_matching_label, named_columns
from cashward.functions.money import CREDIT_TOTAL, total
from cashward.ledger import BOOK_KEY, SERIES_KEY
from cashward.plans.frames import union_by_name
from cashward.plans.sieve import prefilter_by_keys
from cashward.plans.skew import lookup_join

SERIES_METRICS = {
    "line_count": "count(*)",
    "imbalance": total("amount"),
    "credit_total": CREDIT_TOTAL,
    "unset_accounts": f"count_if({is_unset('account_id')})",
    "null_amounts": "count_if(amount IS NULL)",
}

# Conditions on ``SERIES_METRICS`` that block posting; the first match is reported.
SERIES_VALIDATION_RULES = {
    "BAD_ACCOUNT": "unset_accounts > 0",
    "UNBALANCED": "null_amounts > 0 OR imbalance != 0",
}

SEQUENCE_WORD = f"{word_index('sequence')} AS word"


def join_series_lines(
    series: DataFrame, gl_lines: DataFrame, *columns: str
) -> DataFrame:
    """Join a small, persisted ``series`` to its ledger lines' ``line_id`` and ``columns``."""
    lines = gl_lines.selectExpr(*SERIES_KEY, "line_id", *columns)
    return lookup_join(
        prefilter_by_keys(lines, series, SERIES_KEY), series, SERIES_KEY, "line_id"
    )


def build_sequence_bitmaps(
    extra_aggregates: Mapping[str, str] | None = None, /, **tables: DataFrame
) -> DataFrame:
    """Encode each named table's sequences as a bitmap column, with one row per book and ``word``.

    A book's sequences are nearly consecutive, so this shuffles far less than ``distinct`` would.
    ``extra_aggregates`` defines additional aggregates over the lines of each word.
    """
    lines_with_masks = (
        lines.selectExpr("*", SEQUENCE_WORD, f"{bit_mask('sequence')} AS {name}")
        for name, lines in tables.items()
    )
    bitmap_aggregates = {name: f"coalesce(bit_or({name}), 0)" for name in tables}
    return (
        union_by_name(*lines_with_masks)
        .groupBy(*BOOK_KEY, "word")
        .agg(*named_columns(**bitmap_aggregates, **(extra_aggregates or {})))
    )


def deduplicate_staged_lines(staged_lines: DataFrame) -> DataFrame:
    """Select the staged line columns needed by ``compute_series_metrics`` and drop duplicates."""
    return staged_lines.selectExpr(
        *SERIES_KEY, "line_id", "account_id", "amount"
    ).distinct()


def compute_series_metrics(lines: DataFrame) -> DataFrame:
    """Aggregate ``SERIES_METRICS`` per series, for a batch or streaming DataFrame."""
    return lines.groupBy(*SERIES_KEY).agg(*named_columns(**SERIES_METRICS))


def judge_series(series: DataFrame, posted_bitmaps: DataFrame, sound: str) -> DataFrame:
    """Validate each series from its metrics and add a ``status``.

    The status is ALREADY_POSTED, the first failed validation rule, or ``sound`` if it is valid.
    ``posted_bitmaps`` is the general ledger's ``build_sequence_bitmaps`` output, with the bitmap
    column named ``posted``.
    """
    rules = {
        "ALREADY_POSTED": is_bit_set("posted", "sequence"),
        **SERIES_VALIDATION_RULES,
    }
    return (
        series.selectExpr("*", SEQUENCE_WORD)
        .join(posted_bitmaps, [*BOOK_KEY, "word"], "left")
        .selectExpr(
            *series.columns, f"{first_matching_label(rules, otherwise=sound)} AS status"
        )
    )
