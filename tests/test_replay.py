"""Tests that replaying a request queue matches the sequential reference implementation."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from functools import partial

import pytest

from cashward import open_export, replay_requests
from cashward.jobs.queries import replay_year_requests
from tests.support.books import Books
from tests.support.clerk import ReferenceBookkeeper, Line, ExpectedOutcome
from tests.support.compare import collect_row_counts, run_concurrently
from tests.support.example import Y2018, add_series, example_books
from tests.support.messy import generate_messy_books

# Synthetic document numbers that make the counter wrap around or stop incrementing.
PRIOR_DOC_NUMBERS = [
    "CSHACC-2018-997",
    "CSHACC-2018-ABC",
    "cshacc-2018-004",
    "CSHACC-2018-0999",
]
FRESH_BOOK_ID = len(PRIOR_DOC_NUMBERS)


def _make_close_reopen_books():
    """Build books that close and reopen 2018 six times, including one with no prior entry."""
    books = example_books(*range(FRESH_BOOK_ID + 1))
    for book_id, doc_number in enumerate(PRIOR_DOC_NUMBERS):
        add_series(books, book_id, 7, doc_number)
    for book_id in range(FRESH_BOOK_ID + 1):
        for action in ["close", "reopen"] * 6:
            request_id = len(books.tables["requests"])
            requested_at = datetime(2025, 7, 1) + timedelta(minutes=request_id)
            key = {"request_id": request_id, "book_id": book_id, "year_id": Y2018}
            books.add("requests", **key, action=action, requested_at=requested_at)
    return books


def _run_reference_replay(books):
    """Replay the queue sequentially; return each book's bookkeeper and all request outcomes."""
    rows = books.tables["settings"] + books.tables["requests"]
    bookkeepers = {
        book_id: ReferenceBookkeeper(books, book_id)
        for book_id in {row.book_id for row in rows}
    }
    requests_by_id = {
        request.request_id: request for request in books.tables["requests"]
    }
    return bookkeepers, Counter(
        (
            request.request_id,
            *getattr(bookkeepers[request.book_id], request.action)(request.year_id),
        )
        for request in sorted(
            requests_by_id.values(), key=lambda row: (row.requested_at, row.request_id)
        )
        if request.action in ("close", "reopen")
    )


def _replay_in_one_run(spark, books, folder):
    ledger = open_export(spark, books.write(folder))
    return books, [replay_requests(ledger, ledger.requests, f"{folder}/output", "july")]


def _replay_incrementally(spark, books, folder):
    ledger = open_export(spark, books.write(folder))
    output = f"{folder}/output"
    first_day_df = ledger.requests.filter("requested_at < '2025-07-02'")
    first_run = replay_requests(ledger, first_day_df, output, "day-1")
    replay_requests(ledger, ledger.requests, output, "day-2")
    return books, [first_run, replay_requests(ledger, ledger.requests, output, "day-2")]


@pytest.fixture(scope="module")
def replays(spark, spark_at_scale, messy, sample_dir, tmp_path_factory):
    scenarios = {
        "every key split": (
            _replay_in_one_run,
            spark_at_scale,
            generate_messy_books(2, book_count=120),
        ),
        "random": (_replay_in_one_run, spark, generate_messy_books(1, book_count=120)),
        "growing and retried": (_replay_incrementally, spark, messy),
        "back and forth": (_replay_in_one_run, spark, _make_close_reopen_books()),
    }
    jobs = {
        name: partial(*scenario, tmp_path_factory.mktemp("replay"))
        for name, scenario in scenarios.items()
    }
    return run_concurrently(
        jobs | {"sample": partial(replay_year_requests, spark, sample_dir)}
    )


def test_sample_queue_matches_reference(replays, sample_dir):
    _, expected = _run_reference_replay(Books.read(sample_dir))
    assert (
        collect_row_counts(
            replays["sample"].result(), "request_id", *ExpectedOutcome._fields
        )
        == expected
    )


@pytest.mark.parametrize(
    "queue", ["random", "every key split", "growing and retried", "back and forth"]
)
def test_outcomes_lines_and_closed_flags_match_reference(replays, queue):
    books, runs = replays[queue].result()
    bookkeepers, expected = _run_reference_replay(books)
    outcomes = (
        collect_row_counts(run.outcomes, "request_id", *ExpectedOutcome._fields)
        for run in runs
    )
    assert sum(outcomes, Counter()) == expected

    ledger = runs[-1].ledger
    assert collect_row_counts(ledger.gl_lines, "book_id", *Line._fields) == Counter(
        (book_id, *line)
        for book_id, bookkeeper in bookkeepers.items()
        for line in bookkeeper.lines
    )
    assert collect_row_counts(
        ledger.years, "book_id", "year_id", "is_closed"
    ) == Counter(
        (book_id, *year_state)
        for book_id, bookkeeper in bookkeepers.items()
        for year_state in bookkeeper.closed.items()
    )
    assert max(collect_row_counts(ledger.gl_lines, "book_id", "line_id").values()) == 1


@pytest.mark.parametrize("queue", ["random", "every key split"])
def test_random_queues_cover_every_status(replays, queue):
    _, [run] = replays[queue].result()
    assert len(collect_row_counts(run.decisions, "status")) == 11


def test_close_reopen_close_assigns_doc_numbers_001_001_002(replays):
    _, [run] = replays["back and forth"].result()
    first_three_df = run.decisions.filter(
        f"book_id = {FRESH_BOOK_ID} AND sequence <= 3"
    )
    columns = "sequence", "status", "doc_number", "reversed_sequence"
    assert sorted(collect_row_counts(first_three_df, *columns)) == [
        (1, "CREATED", "CSHACC-2018-001", None),
        (2, "REVERSED", "CSHACC-2018-001", 1),
        (3, "CREATED", "CSHACC-2018-002", None),
    ]
