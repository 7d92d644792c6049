"""Replay a queue of close and reopen requests, where each outcome depends on earlier requests.

Processing a book's queue sequentially would confine it to a single task. Documents and settings
do not change during a replay, so the state at each request is derived from running aggregates:

* a year is closed if the last successful request was a close;
* the number of the n-th entry on a counter depends only on n and the counter's initial value;
* an entry can be reversed if its number is the highest, has one series, and is not reversed yet.

Each of these is computed as a running column, which scales to a queue of any length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cashward.functions.entry_numbers import (
    COUNTER_MODULUS,
    format_counter_suffix,
    format_entry_number,
)
from cashward.ledger import BOOK_KEY, YEAR_KEY, Ledger
from cashward.operators import decisions
from cashward.operators.numbering import (
    COUNTER_KEY,
    NEXT_COUNTER,
    NEXT_DOC_NUMBER,
    get_high_water_marks,
    get_reserved_ids,
)
from cashward.plans.running import (
    RunningColumn,
    find_skewed_groups,
    in_windows,
    previous_non_null,
    running_sum,
    with_running,
)
from cashward.plans.scratch import materialize, persist_for_reuse
from cashward.plans.skew import lookup_join

IS_KNOWN_ACTION = "(action IN ('close', 'reopen'))"
QUEUE_ORDER = ["requested_at", "request_id"]
QUEUE_POSITION = f"struct({', '.join(QUEUE_ORDER)})"

# A year's requests are a subset of its counter's, so the two groupings share one shuffle.
_COUNTER_YEAR_KEY = [*COUNTER_KEY, "year_id"]

# ``with_running``, or a function with a compatible signature.
RunningAggregator = Callable[..., DataFrame]


def decide_requests(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """Decide each distinct close or reopen request, ordered by time and id within its book.

    The result has the columns of the ``decide_*`` functions, the request's columns, and the
    ``sequence`` of any entry it posts.
    """
    valid_requests = requests.filter(IS_KNOWN_ACTION)
    years = decisions.with_document_totals(
        persist_for_reuse(decisions.resolve_target_years(ledger, valid_requests)),
        ledger,
    )
    return decide_queue(
        valid_requests,
        decisions.with_entries(years, ledger.gl_lines),
        get_reserved_ids(ledger),
    )


def decide_queue(
    requests: DataFrame, years: DataFrame, reserved_ids: DataFrame
) -> DataFrame:
    """Like ``decide_requests``, but given the output of ``with_entries`` and ``get_reserved_ids``.

    Skewed books, which have too many requests for one task, are detected once. Only these have
    their rows materialized and split at each step; the rest use plain windows in a single plan.
    """
    queue = _build_queue(requests, years, reserved_ids)
    skewed_books = find_skewed_groups(queue, BOOK_KEY, QUEUE_ORDER)
    if skewed_books is None:
        return _replay_queue(queue, in_windows)
    regular_queue, skewed_queue = (
        queue.join(skewed_books, BOOK_KEY, how) for how in ("left_anti", "left_semi")
    )
    return _replay_queue(regular_queue, in_windows).unionByName(
        _replay_queue(skewed_queue, _materialize_with_running)
    )


def _replay_queue(queue: DataFrame, running: RunningAggregator) -> DataFrame:
    for step in (_with_entry_numbers, _with_active_entry, _with_status, _with_postings):
        queue = step(queue, running)
    return queue


def _materialize_with_running(
    rows: DataFrame, group: list[str], order: list[str], **columns: RunningColumn
) -> DataFrame:
    return with_running(materialize(rows), group, order, **columns)


def _build_queue(
    requests: DataFrame, years: DataFrame, reserved_ids: DataFrame
) -> DataFrame:
    """Deduplicate the requests, join their year's static attributes, and materialize the result."""
    year_attributes = (
        years.join(get_high_water_marks(reserved_ids), BOOK_KEY, "left")
        .selectExpr(
            "* EXCEPT (is_closed)",
            "is_closed IS TRUE AS was_closed",
            "false AS is_closed",
        )
        .selectExpr(
            *YEAR_KEY,
            "coalesce(end_year, '') AS end_year",
            "start_date",
            "end_date",
            "was_closed",
            "is_eligible",
            "has_period",
            "entry",
            f"{decisions.CLOSE_STATUS} AS status_if_open",
            f"{NEXT_COUNTER} AS first_counter",
            # A manually entered number that sorts above the next one stops the counter advancing.
            f"({NEXT_DOC_NUMBER} > last_doc_number) IS NOT FALSE AS counter_moves",
            "top_suffix",
            "top_series",
            "top_sequence",
            "last_sequence",
            "last_line_id",
        )
    )
    distinct_requests = requests.selectExpr(
        *YEAR_KEY, "action", *QUEUE_ORDER
    ).distinct()
    return materialize(
        lookup_join(distinct_requests, year_attributes, YEAR_KEY, "request_id")
    )


def _with_closed_flag(
    queue: DataFrame, running: RunningAggregator, reopening_fails: str
) -> DataFrame:
    """Add ``is_closed``, the year's closed flag before the request is applied."""
    close_succeeds = decisions.closed_after_close("status_if_open")
    new_flag = (
        f"CASE WHEN action = 'close' AND {close_succeeds} THEN true"
        f" WHEN action = 'reopen' AND NOT ({reopening_fails}) THEN false END"
    )
    flagged = running(
        queue, _COUNTER_YEAR_KEY, QUEUE_ORDER, set_flag=previous_non_null(new_flag)
    )
    return flagged.selectExpr(
        "* EXCEPT (set_flag)", "coalesce(set_flag, was_closed) AS is_closed"
    )


def _with_entry_numbers(queue: DataFrame, running: RunningAggregator) -> DataFrame:
    """Flag the requests that post an entry or attempt a reversal, and number the new entries.

    Only a year without periods can fail to reopen, and such a year posts nothing. The ledger's
    history can therefore be computed as if every reopen request succeeded.
    """
    events = _with_closed_flag(queue, running, reopening_fails="false").selectExpr(
        "* EXCEPT (is_closed)",
        "action = 'close' AND NOT is_closed AND status_if_open = 'CREATED' AS creates",
        "action = 'reopen' AND is_closed AND is_eligible AND has_period AS seeks_entry",
    )
    counted = running(
        events, COUNTER_KEY, QUEUE_ORDER, entries=running_sum("int(creates)")
    )
    # After 999 the counter wraps to 000 and stays there, because 999 remains the maximum.
    counter = "first_counter + if(counter_moves, entries - 1, 0)"
    latest_suffix = format_counter_suffix(
        f"if({counter} < {COUNTER_MODULUS}, {counter}, 0)"
    )
    highest_suffix = format_counter_suffix(f"least({counter}, {COUNTER_MODULUS - 1})")
    return counted.selectExpr(
        "*",
        f"if(creates, {latest_suffix}, NULL) AS new_suffix",
        f"if(entries > 0, {highest_suffix}, NULL) AS highest_new_suffix",
    )


def _with_active_entry(queue: DataFrame, running: RunningAggregator) -> DataFrame:
    """Add the running maximum ``suffix`` and whether its entry ``is_active`` at each request."""
    existing_series_count = "if(suffix = top_suffix, top_series, 0)"
    new_series_count = (
        "if(suffix = highest_new_suffix, if(counter_moves, 1, entries), 0)"
    )
    with_max_suffix = queue.selectExpr(
        "*", "greatest(top_suffix, highest_new_suffix) AS suffix"
    ).selectExpr(
        "*", f"{existing_series_count} + {new_series_count} = 1 AS posted_once"
    )
    reversed_suffix = previous_non_null("if(seeks_entry AND posted_once, suffix, NULL)")
    return running(
        with_max_suffix, COUNTER_KEY, QUEUE_ORDER, reversed_suffix=reversed_suffix
    ).selectExpr("*", "posted_once AND NOT suffix <=> reversed_suffix AS is_active")


def _with_status(queue: DataFrame, running: RunningAggregator) -> DataFrame:
    """Add each request's ``status`` and the year's resulting closed flag, ``closed_after``."""
    is_period_missing = "is_eligible AND is_active AND has_period IS NULL"
    flagged = _with_closed_flag(queue, running, reopening_fails=is_period_missing)
    close_status = "if(is_closed, 'ALREADY_CLOSED', status_if_open)"
    after_close = decisions.closed_after_close("status")
    after_reopen = decisions.closed_after_reopen("status")
    return flagged.selectExpr(
        "*",
        f"if(action = 'close', {close_status}, {decisions.REOPEN_STATUS}) AS status",
    ).selectExpr(
        "*", f"if(action = 'close', {after_close}, {after_reopen}) AS closed_after"
    )


def _with_postings(queue: DataFrame, running: RunningAggregator) -> DataFrame:
    """Assign a sequence to each posting, and link each reversal to the entry it reverses.

    An entry created earlier in the same queue is not in the ledger yet, so its reversal includes
    a copy of the ``entry``.
    """
    is_posting = decisions.IS_POSTING_STATUS
    counted = running(
        queue, BOOK_KEY, QUEUE_ORDER, postings=running_sum(f"int({is_posting})")
    )
    numbered = counted.selectExpr(
        "*",
        f"if({is_posting}, coalesce(last_sequence, 0) + postings, NULL) AS sequence",
    )
    new_top_entry = previous_non_null(
        "if(new_suffix = suffix, struct(sequence, entry), NULL)"
    )
    doc_number = format_entry_number("end_year", "coalesce(new_suffix, suffix)")
    return running(
        numbered, COUNTER_KEY, QUEUE_ORDER, new_top=new_top_entry
    ).selectExpr(
        *QUEUE_ORDER,
        "action",
        *YEAR_KEY,
        "start_date",
        "end_date",
        "status",
        "is_closed",
        "closed_after",
        f"if({is_posting}, {doc_number}, NULL) AS doc_number",
        "CASE status WHEN 'CREATED' THEN entry WHEN 'REVERSED' THEN new_top.entry END AS entry",
        "if(status = 'REVERSED', coalesce(new_top.sequence, top_sequence), NULL)"
        " AS reversed_sequence",
        "last_line_id",
        "sequence",
    )
