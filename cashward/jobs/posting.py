"""Append lines to the stored general ledger and post staged series."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from cashward.functions.expressions import first_matching_label
from cashward.ledger import BOOK_KEY, SERIES_KEY, Ledger
from cashward.operators.numbering import assign_line_ids, get_high_water_marks
from cashward.operators.series import (
    SERIES_VALIDATION_RULES,
    deduplicate_staged_lines,
    judge_series,
    compute_series_metrics,
    build_sequence_bitmaps,
)
from cashward.plans.frames import conform_to_schema, create_empty_frame
from cashward.plans.scratch import persist_for_reuse
from cashward.plans.skew import lookup_join
from cashward.sources.fingerprints import content_fingerprints
from cashward.sources.store import LedgerStore

# Schema of a stored line: the general ledger columns, followed by lineage columns.
_POSTED_COLUMNS = {
    "book_id": "BIGINT",
    "line_id": "BIGINT",
    "sequence": "BIGINT",
    "source": "STRING",
    "doc_type": "STRING",
    "doc_number": "STRING",
    "account_id": "BIGINT",
    "amount": "DECIMAL(38, 2)",
    "dist_date": "DATE",
    "notes": "STRING",
    "year_id": "BIGINT",
    "line_no": "INT",
    "component": "STRING",
    "reversed_line_id": "BIGINT",
    "staged_line_id": "BIGINT",
}


class InvalidSeriesError(ValueError):
    """Raised when a series to be posted is unbalanced or is missing an account."""


@dataclass(frozen=True)
class JournalRunResult:
    """The result of posting staged lines, read back from the store."""

    outcomes: DataFrame
    lines: DataFrame
    rejected_lines: DataFrame
    ledger: Ledger


def require_valid_series(lines: DataFrame) -> DataFrame:
    """Return ``lines`` unchanged, or raise if any series is unbalanced or is missing an account."""
    validation_results = compute_series_metrics(lines).selectExpr(
        *SERIES_KEY, f"{first_matching_label(SERIES_VALIDATION_RULES)} AS fault"
    )
    invalid_row = validation_results.filter("fault IS NOT NULL").first()
    if invalid_row:
        raise InvalidSeriesError(
            f"Book {invalid_row.book_id}, series {invalid_row.sequence}: {invalid_row.fault}"
        )
    return lines


def append_lines(
    store: LedgerStore, run: str, build_lines: Callable[[], DataFrame]
) -> DataFrame:
    """Append the numbered lines from ``build_lines`` to the ledger atomically and idempotently."""

    def build_timestamped_lines() -> DataFrame:
        return conform_to_schema(build_lines(), _POSTED_COLUMNS).selectExpr(
            "*", "localtimestamp() AS created_at"
        )

    return store.append("gl_lines", run, build_timestamped_lines)


def get_job_posted_lines(store: LedgerStore) -> DataFrame:
    """Return all lines posted by jobs that are not in the export, with their lineage columns."""
    lines = store.standing("gl_lines")
    if lines is None:
        return create_empty_frame(
            store.spark, _POSTED_COLUMNS | {"created_at": "TIMESTAMP_NTZ"}
        )
    return lines.drop("version")


def post_staged_series(ledger: Ledger, output: str, run_id: str) -> JournalRunResult:
    """Post the ledger's valid staged series and quarantine the rest with a rejection reason.

    A series is rejected if its sequence already exists in the general ledger, if a line has no
    account, or if it does not sum to zero. A rejected series does not block other series.

    A run fingerprints its staged lines by content. Reusing the run id after they change raises
    ``ChangedInputError``; use a new run id to revalidate corrected series.
    """
    store = LedgerStore(ledger, output)
    fingerprints = content_fingerprints({"staged_lines": ledger.staged_lines})
    with store.run("post", run_id, fingerprints=fingerprints) as run:
        current_ledger = store.ledger()
        validation_results = store.decisions("post").append_once(
            run, lambda: _validate_staged_series(current_ledger)
        )
        get_lines_with_status = cache(
            lambda: _get_staged_lines_with_status(current_ledger, validation_results)
        )
        rejected_lines = store.table("rejected_lines").append_once(
            run,
            lambda: get_lines_with_status()
            .filter("status != 'POSTED'")
            .drop("last_line_id"),
        )
        lines = append_lines(
            store,
            run,
            lambda: _assign_staged_line_ids(
                get_lines_with_status().filter("status = 'POSTED'")
            ),
        )
    return JournalRunResult(
        validation_results.drop("last_line_id"), lines, rejected_lines, store.ledger()
    )


def _validate_staged_series(ledger: Ledger) -> DataFrame:
    series_metrics = persist_for_reuse(
        compute_series_metrics(deduplicate_staged_lines(ledger.staged_lines))
    )
    high_water_marks = get_high_water_marks(ledger.gl_lines)
    series_with_marks = lookup_join(
        series_metrics, high_water_marks, BOOK_KEY, "sequence", "left"
    )
    posted_bitmaps = build_sequence_bitmaps(posted=ledger.gl_lines)
    return judge_series(series_with_marks, posted_bitmaps, sound="POSTED").selectExpr(
        *SERIES_KEY, "status", "line_count", "imbalance", "credit_total", "last_line_id"
    )


def _get_staged_lines_with_status(
    ledger: Ledger, validation_results: DataFrame
) -> DataFrame:
    """Deduplicate the staged lines and join each to the validation status of its series."""
    staged = ledger.staged_lines
    statuses = validation_results.selectExpr(*SERIES_KEY, "status", "last_line_id")
    return persist_for_reuse(
        lookup_join(staged.distinct(), statuses, SERIES_KEY, "line_id", origin=staged)
    )


def _assign_staged_line_ids(staged_lines: DataFrame) -> DataFrame:
    return assign_line_ids(
        staged_lines.selectExpr(
            "* EXCEPT (line_id)", "line_id AS position", "line_id AS staged_line_id"
        )
    )
