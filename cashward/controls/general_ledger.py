"""Checks that general ledger series balance and have no sequence gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashward.functions.bitsets import bits_below, highest_set_bit, is_bit_set
from cashward.functions.documents import is_unset
from cashward.functions.expressions import named_columns
from cashward.ledger import BOOK_KEY, SERIES_KEY
from cashward.operators.accounts import with_accounts
from cashward.operators.series import SERIES_METRICS, build_sequence_bitmaps
from cashward.plans.running import previous_non_null, running_sum, with_running
from cashward.plans.scratch import persist_for_reuse


def unbalanced_series(gl_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find posted series that do not sum to zero, have null amounts or use an unknown account."""
    metrics = {
        name: SERIES_METRICS[name]
        for name in ("line_count", "imbalance", "null_amounts")
    }
    invalid_account_count = (
        f"count_if(is_known_account IS NULL OR {is_unset('account_id')})"
    )
    return (
        with_accounts(gl_lines, accounts, "left")
        .groupBy(*SERIES_KEY)
        .agg(
            *named_columns(
                **metrics,
                bad_accounts=invalid_account_count,
                first_date="min(dist_date)",
            )
        )
        .filter("imbalance != 0 OR null_amounts > 0 OR bad_accounts > 0")
    )


def sequence_gaps(gl_lines: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """Find gaps between posted sequence numbers and count the staged sequences in each gap.

    Sequences are packed into 64-bit bitmap words before the shuffle. Missing sequences can number
    in the billions, so they are never enumerated. Each posted sequence that follows an unused one
    ends a gap, which starts after the previous posted sequence, in the same or an earlier word.
    """
    bitmaps = build_sequence_bitmaps(posted=gl_lines, staged=staged_lines).selectExpr(
        *BOOK_KEY, "word", "posted", "staged & ~posted AS waiting"
    )

    def boundary_expr(position: str) -> str:
        """Build a struct of the sequence at a bit position and the staged-only count below it."""
        staged_count = f"waiting_so_far - bit_count(waiting) + bit_count({bits_below('waiting', position)})"
        boundary = (
            f"struct(word * 64 + {position} AS sequence, {staged_count} AS waiting)"
        )
        return f"if({position} IS NULL, NULL, {boundary})"

    running_counts = with_running(
        persist_for_reuse(bitmaps),
        BOOK_KEY,
        ["word"],
        waiting_so_far=running_sum("bit_count(waiting)"),
    )
    return (
        with_running(
            persist_for_reuse(running_counts),
            BOOK_KEY,
            ["word"],
            earlier=previous_non_null(boundary_expr(highest_set_bit("posted"))),
        )
        .selectExpr("*", "explode(sequence(0, 63)) AS position")
        .filter(is_bit_set("posted & ~shiftleft(posted, 1)", "position"))
        .selectExpr(
            "*", f"{highest_set_bit(bits_below('posted', 'position'))} AS lower"
        )
        .selectExpr("*", f"coalesce({boundary_expr('lower')}, earlier) AS low")
        .selectExpr("*", f"{boundary_expr('position')} AS high")
        .filter("high.sequence > low.sequence + 1")
        .selectExpr(
            *BOOK_KEY,
            "low.sequence + 1 AS first_missing",
            "high.sequence - 1 AS last_missing",
            "last_missing - low.sequence AS missing_count",
            "high.waiting - low.waiting AS staged_count",
        )
    )
