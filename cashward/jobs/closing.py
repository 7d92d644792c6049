"""Year-end jobs: adjust, reverse, close, reopen, reclose, and replay a request queue.

A run writes its decisions, then appends its lines, and only then updates year flags, so a year is
never closed without its entry. Period flags are never written: if the last period is closed, the
entry is posted to it and it stays closed.

``targets`` contains ``book_id`` and ``year_id``; None selects every year in the ledger. Reusing a
run id with different targets, options or exported files raises ``ReuseError`` instead of being
treated as a retry.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from cashward.functions.documents import IS_INCOME_ACCOUNT
from cashward.functions.expressions import named_columns
from cashward.functions.money import CREDIT_TOTAL, coalesce_zero, total
from cashward.jobs.focus import prune_ledger
from cashward.jobs.posting import append_lines, require_valid_series
from cashward.ledger import BOOK_KEY, SERIES_KEY, YEAR_KEY, Ledger
from cashward.operators.accounts import with_accounts
from cashward.operators.components import COMPONENT_KEY
from cashward.operators.decisions import (
    IS_POSTING_STATUS,
    decide_adjustments,
    decide_closes,
    decide_reopenings,
    decide_reversals,
)
from cashward.operators.journal import entry_lines, build_reversal_lines
from cashward.operators.notes import (
    format_detail_lines,
    paginate_notes,
    oversized_notes,
    with_details,
)
from cashward.operators.numbering import (
    assign_line_ids,
    assign_series,
    build_numbering_summary,
)
from cashward.operators.replay import IS_KNOWN_ACTION, QUEUE_POSITION, decide_requests
from cashward.plans.frames import union_by_name
from cashward.plans.scratch import materialize, persist_for_reuse
from cashward.plans.skew import lookup_join
from cashward.plans.skipping import build_pruning_filter
from cashward.sources.claims import ReuseError
from cashward.sources.run_table import STEP_SEPARATOR
from cashward.sources.store import LedgerStore

_logger = logging.getLogger(__name__)

DecisionFn = Callable[[Ledger, DataFrame | None], DataFrame]
NumberingFn = Callable[[], DataFrame]

# Input tables for an entry, in addition to those the store as a whole is pinned to.
_DOCUMENT_TABLES = ("periods", "items", "applications", "receipts")

_IS_FLAG_CHANGED = "closed_after != (is_closed IS TRUE)"


@dataclass(frozen=True)
class YearRunResult:
    """A run's decisions and posted lines, read back from the store, and the updated ledger.

    For a run with notes, ``oversized_notes`` gives the ``sequence`` and size of each oversized
    note. The corresponding lines reference ``posted_note_pages``.
    """

    decisions: DataFrame
    lines: DataFrame
    ledger: Ledger
    oversized_notes: DataFrame | None = None

    @property
    def outcomes(self) -> DataFrame:
        """Each decision with the ``line_count`` and ``credit_total`` it actually posted.

        ``oversized_notes`` lists the components whose lines do not contain their full note.
        """
        row_id = "request_id" if "request_id" in self.decisions.columns else "year_id"
        outcomes = with_posted_totals(self.decisions, self.lines, row_id)
        if self.oversized_notes is None:
            return outcomes.selectExpr(
                "*", "CAST(array() AS ARRAY<STRING>) AS oversized_notes"
            )
        agg_exprs = named_columns(components="sort_array(collect_list(component))")
        oversized_by_year = self.oversized_notes.groupBy(*YEAR_KEY).agg(*agg_exprs)
        return outcomes.join(oversized_by_year, YEAR_KEY, "left").selectExpr(
            *outcomes.columns, "coalesce(components, array()) AS oversized_notes"
        )


def adjust_years(
    ledger: Ledger,
    targets: DataFrame | None,
    output: str,
    run_id: str,
    notes: bool = False,
) -> YearRunResult:
    """Post the entries that restate the target years on a cash basis, leaving the years open.

    With ``notes``, each line also lists the source documents for its amount. The lists are also
    stored as pages, which a line references when its list is too long for a single value. See
    ``YearRunResult``.
    """
    store = LedgerStore(ledger, output)
    with store.run(
        "adjust", run_id, store.listings(_DOCUMENT_TABLES), notes=notes
    ) as run:
        decisions = _get_or_create_decisions(
            store, run, "adjust", decide_adjustments, targets
        )
        return _post_entries(store, run, decisions, notes)


def reverse_adjustments(
    ledger: Ledger, targets: DataFrame | None, output: str, run_id: str
) -> YearRunResult:
    """Post a reversal of each open target year's active entry, retaining the original entry."""
    store = LedgerStore(ledger, output)
    with store.run("reverse", run_id) as run:
        decisions = _get_or_create_decisions(
            store, run, "reverse", decide_reversals, targets
        )
        lines = _post_reversals(store, run, decisions)
    return YearRunResult(decisions, lines, store.ledger())


def close_years(
    ledger: Ledger,
    targets: DataFrame | None,
    output: str,
    run_id: str,
    notes: bool = False,
    before_closing: Callable[[DataFrame], None] | None = None,
) -> YearRunResult:
    """Adjust the target years and mark them closed.

    ``before_closing`` is called with the posted lines while all years are still open. If it
    raises, the run remains incomplete until it is resubmitted or abandoned.
    """
    store = LedgerStore(ledger, output)
    with store.run(
        "close", run_id, store.listings(_DOCUMENT_TABLES), notes=notes
    ) as run:
        return _close(store, run, targets, notes, before_closing)


def reopen_years(
    ledger: Ledger, targets: DataFrame | None, output: str, run_id: str
) -> YearRunResult:
    """Mark the target years open and reverse their active entries."""
    store = LedgerStore(ledger, output)
    with store.run("reopen", run_id) as run:
        return _run_reopen(store, run, targets)


def reclose_years(
    ledger: Ledger,
    targets: DataFrame | None,
    output: str,
    run_id: str,
    notes: bool = False,
) -> tuple[YearRunResult, YearRunResult]:
    """Reopen the target years, close them using the current documents, and return both results.

    If ``targets`` is None, use the years that were closed when the run first started.
    """
    store = LedgerStore(ledger, output)
    document_listings = store.listings(_DOCUMENT_TABLES)
    with store.run(
        "reclose", run_id, document_listings, notes=notes, all_closed=targets is None
    ) as run:
        if targets is None:
            targets = store.decisions("reclose").append_once(
                run, lambda: store.ledger().years.filter("is_closed").select(*YEAR_KEY)
            )
        numbering = cache(
            lambda: _load_numbering_digest(prune_ledger(store.ledger(), targets))
        )
        reopened = _run_reopen(
            store, f"{run}{STEP_SEPARATOR}reopen", targets, numbering
        )

        def get_numbering_with_reversals() -> DataFrame:
            return union_by_name(
                numbering(), reopened.lines.select(*numbering().columns)
            )

        close_step = f"{run}{STEP_SEPARATOR}close"
        return reopened, _close(
            store,
            close_step,
            reopened.decisions,
            notes,
            numbering=get_numbering_with_reversals,
        )


def replay_requests(
    ledger: Ledger, requests: DataFrame, output: str, run_id: str
) -> YearRunResult:
    """Process close and reopen requests, ordered by time and id within each book.

    Requests already processed by an earlier run on this store are skipped, so the job can run
    incrementally over a growing queue, with a new run id each time.
    """
    store = LedgerStore(ledger, output)

    def decide(new_requests: DataFrame) -> DataFrame:
        return decide_requests(prune_ledger(store.ledger(), new_requests), new_requests)

    with store.run("replay", run_id, store.listings(_DOCUMENT_TABLES)) as run:
        if store.runs.ending(run):
            processed = store.decisions("replay").read()
            if (
                not requests.filter(IS_KNOWN_ACTION)
                .join(processed, "request_id", "left_anti")
                .isEmpty()
            ):
                raise ReuseError(
                    f"Run {run} ended before these requests came; use a new run id."
                )
        return process_request_queue(
            store, run, "replay", requests, ["request_id"], decide
        )


def process_request_queue(
    store: LedgerStore,
    run: str,
    job: str,
    requests: DataFrame,
    idempotency_key: list[str],
    decide: Callable[[DataFrame], DataFrame],
) -> YearRunResult:
    """Process the requests whose ``idempotency_key`` values ``job`` has not already processed.

    Decisions, lines and flags are written sorted by book to enable data skipping in later runs.
    """

    def get_new_requests() -> DataFrame:
        processed = store.decisions(job).read()
        if processed is None:
            return requests
        if "book_id" in idempotency_key:
            processed = build_pruning_filter(requests, "book_id")(processed)
        return persist_for_reuse(requests.join(processed, idempotency_key, "left_anti"))

    def build_decisions() -> DataFrame:
        return decide(get_new_requests()).sortWithinPartitions(*BOOK_KEY)

    def build_lines() -> DataFrame:
        lines = require_valid_series(entry_lines(decisions))
        posted_entry_reversals = decisions.filter(
            "entry IS NULL AND status = 'REVERSED'"
        )
        if not posted_entry_reversals.isEmpty():
            lines = union_by_name(
                lines, _build_reversal_lines(store, posted_entry_reversals)
            )
        return assign_line_ids(lines).sortWithinPartitions(*BOOK_KEY)

    def build_final_flags() -> DataFrame:
        latest_flag_expr = f"max_by(closed_after, {QUEUE_POSITION})"
        return (
            decisions.filter(_IS_FLAG_CHANGED)
            .groupBy(*YEAR_KEY)
            .agg(*named_columns(is_closed=latest_flag_expr))
        )

    decisions = store.append(f"decisions/{job}", run, build_decisions)
    lines = append_lines(store, run, build_lines)
    store.append(
        "year_flags", run, lambda: build_final_flags().sortWithinPartitions(*BOOK_KEY)
    )
    return YearRunResult(decisions, lines, store.ledger())


def posted_note_pages(store: LedgerStore) -> DataFrame | None:
    """Return the full audit text of all entries posted with notes, or None if there are none.

    To rebuild the document list for a ``sequence`` and ``component``, order its rows by ``page``.
    """
    return store.standing("note_pages")


def posted_oversized_notes(store: LedgerStore) -> DataFrame | None:
    """Return all runs' notes that are stored in full only as pages, or None if no run had notes."""
    return store.standing("oversized_notes")


def with_posted_totals(
    decisions: DataFrame, lines: DataFrame, row_id: str
) -> DataFrame:
    """Add the count and credit total of the posted ``lines`` to each decision."""
    totals = lines.groupBy(*SERIES_KEY).agg(
        *named_columns(line_count="count(*)", credit_total=CREDIT_TOTAL)
    )
    return lookup_join(decisions, totals, SERIES_KEY, row_id, "left").selectExpr(
        "* EXCEPT (line_count, credit_total)",
        "coalesce(line_count, 0) AS line_count",
        f"{coalesce_zero('credit_total')} AS credit_total",
    )


def summarize_reclose(reopened: YearRunResult, closed: YearRunResult) -> DataFrame:
    """Return the reopen status, close status and net income change for each reclosed year."""
    postings = union_by_name(reopened.lines, closed.lines)
    income_changes = (
        with_accounts(postings, closed.ledger.accounts.filter(IS_INCOME_ACCOUNT))
        .groupBy(*YEAR_KEY)
        .agg(*named_columns(income_change=total("amount")))
    )
    reopen_outcomes = reopened.decisions.selectExpr(
        *YEAR_KEY, "status AS reopen_status", "doc_number AS reversed_doc_number"
    )
    close_outcomes = closed.decisions.selectExpr(
        *YEAR_KEY, "status AS close_status", "doc_number", "closed_after"
    )
    return (
        reopen_outcomes.join(close_outcomes, YEAR_KEY)
        .join(income_changes, YEAR_KEY, "left")
        .selectExpr(
            "* EXCEPT (income_change)",
            f"{coalesce_zero('income_change')} AS income_change",
        )
    )


def _close(
    store: LedgerStore,
    run: str,
    targets: DataFrame | None,
    notes: bool,
    before_closing: Callable[[DataFrame], None] | None = None,
    numbering: NumberingFn | None = None,
) -> YearRunResult:
    decisions = _get_or_create_decisions(
        store, run, "close", decide_closes, targets, numbering
    )
    result = _post_entries(store, run, decisions, notes)
    if before_closing:
        before_closing(result.lines)
    _write_year_flags(store, run, decisions)
    return result


def _run_reopen(
    store: LedgerStore,
    run: str,
    targets: DataFrame | None,
    numbering: NumberingFn | None = None,
) -> YearRunResult:
    decisions = _get_or_create_decisions(
        store, run, "reopen", decide_reopenings, targets, numbering
    )
    lines = _post_reversals(store, run, decisions)
    _write_year_flags(store, run, decisions)
    return YearRunResult(decisions, lines, store.ledger())


def _get_or_create_decisions(
    store: LedgerStore,
    run: str,
    job: str,
    decide: DecisionFn,
    targets: DataFrame | None,
    numbering: NumberingFn | None = None,
) -> DataFrame:
    """Write the run's decisions with their sequences, or read them back for a resumed run.

    Decisions need only the general ledger summary from ``build_numbering_summary``. Steps that
    share a summary pass it as ``numbering``.
    """

    def build_decisions() -> DataFrame:
        pruned_ledger = prune_ledger(store.ledger(), targets)
        # Use a sort-merge join: the summary grows with the books, but Spark would broadcast it
        # based on its compressed file size.
        summary = (
            numbering() if numbering else _load_numbering_digest(pruned_ledger)
        ).hint("merge")
        return assign_series(
            decide(pruned_ledger.replace(gl_lines=summary), targets),
            summary,
            IS_POSTING_STATUS,
        )

    table = store.decisions(job)
    is_resumed = any(part.run_id == run for part in table.parts())
    decisions = table.append_once(run, build_decisions)
    if is_resumed:
        requested_years = (store.base.years if targets is None else targets).select(
            *YEAR_KEY
        )
        decided_years = decisions.select(*YEAR_KEY)
        if (
            not requested_years.subtract(decided_years)
            .union(decided_years.subtract(requested_years))
            .isEmpty()
        ):
            raise ReuseError(
                f"Run {run} was started for other years; use a new run id."
            )
    return decisions


def _load_numbering_digest(ledger: Ledger) -> DataFrame:
    return materialize(build_numbering_summary(ledger))


def _post_entries(
    store: LedgerStore, run: str, decisions: DataFrame, notes: bool
) -> YearRunResult:
    pages, oversized = _write_notes(store, run, decisions) if notes else (None, None)

    def build_lines() -> DataFrame:
        lines = assign_line_ids(require_valid_series(entry_lines(decisions)))
        if not notes:
            return lines
        if oversized_count := oversized.count():
            _logger.warning(
                "%d notes of %s are too long, and refer to their pages.",
                oversized_count,
                run,
            )
        return with_details(lines, pages, oversized if oversized_count else None)

    return YearRunResult(
        decisions, append_lines(store, run, build_lines), store.ledger(), oversized
    )


def _write_notes(
    store: LedgerStore, run: str, decisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write and return the note pages and oversized notes for components that have lines."""
    posted_components = (
        entry_lines(decisions).select(*COMPONENT_KEY, "sequence").distinct()
    )

    def build_pages() -> DataFrame:
        years = decisions.filter(IS_POSTING_STATUS).selectExpr(
            *YEAR_KEY, "start_date", "end_date"
        )
        ledger = prune_ledger(store.base, years)
        lines = format_detail_lines(ledger.items, ledger.applications, years)
        # Persist the pages because the join scans them a second time to find the longest notes.
        return lookup_join(
            persist_for_reuse(paginate_notes(lines)),
            posted_components,
            COMPONENT_KEY,
            "page",
        )

    def find_oversized_notes() -> DataFrame:
        return oversized_notes(pages).join(posted_components, COMPONENT_KEY)

    pages = store.append("note_pages", run, build_pages)
    return pages, store.append("oversized_notes", run, find_oversized_notes)


def _post_reversals(store: LedgerStore, run: str, decisions: DataFrame) -> DataFrame:
    return append_lines(
        store, run, lambda: assign_line_ids(_build_reversal_lines(store, decisions))
    )


def _build_reversal_lines(store: LedgerStore, decisions: DataFrame) -> DataFrame:
    reversals = decisions.filter("status = 'REVERSED'")
    return persist_for_reuse(
        build_reversal_lines(
            reversals, prune_ledger(store.ledger(), reversals).gl_lines
        )
    )


def _write_year_flags(store: LedgerStore, run: str, decisions: DataFrame) -> None:
    flags = decisions.filter(_IS_FLAG_CHANGED).selectExpr(
        *YEAR_KEY, "closed_after AS is_closed"
    )
    store.append("year_flags", run, lambda: flags)
