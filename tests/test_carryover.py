"""Stored entries persist across refreshes and are delivered back to the source system."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from cashward import (
    LedgerStore,
    abandon_run,
    close_years,
    hand_back,
    install_defaults,
    load_ledger,
    open_export,
    open_ledger,
    open_loaded,
    post_staged_series,
    posted_note_pages,
    ready_deliveries,
    reclose_years,
    refresh_loaded,
    reopen_years,
)
from cashward.cli import main
from cashward.jobs import handback
from cashward.jobs.loading import CLOSING_TABLES
from cashward.jobs.year_end import carry_forward
from cashward.ledger import DEFAULT_AS_OF
from cashward.reports.queries import cash_basis_trial_balance
from cashward.sources.claims import ReuseError
from cashward.sources.run_table import RunTable
from cashward.sources.runs import UnfinishedRunError
from cashward.sources.schemas import LAYOUTS
from tests.support.books import Books
from tests.support.compare import collect_row_counts
from tests.support.example import AR, REVENUE, Y2018, add_series, example_books

FIRST = "CSHACC-2018-001"
SECOND = "CSHACC-2018-002"


class SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a job."""


@pytest.fixture
def export(spark, tmp_path_factory):
    """Return a factory that writes the current state of the books to a new export and opens it."""
    return lambda books: open_export(
        spark, books.write(tmp_path_factory.mktemp("export"))
    )


@pytest.fixture
def target(spark):
    return spark.sql(f"SELECT explode(array(1, 2)) AS book_id, {Y2018} AS year_id")


def _series(ledger, book_id=1):
    return collect_row_counts(
        ledger.gl_lines.filter(f"book_id = {book_id}"), "sequence", "doc_number"
    )


def _get_closed_years(ledger):
    return set(
        collect_row_counts(ledger.years.filter("is_closed"), "book_id", "year_id")
    )


def _stage_series(books: Books, book_id: int, sequence: int, amount: int = 5) -> None:
    for offset, (account_id, signed_amount) in enumerate(
        [(AR, amount), (REVENUE, -amount)]
    ):
        line = {
            "line_id": 2 * sequence + offset,
            "account_id": account_id,
            "amount": signed_amount,
        }
        books.add("staged_lines", book_id=book_id, sequence=sequence, **line)


def _import_delivery(books: Books, delivery_dir: str, shift: int) -> None:
    """Simulate the accounting system importing a delivery and renumbering its lines."""
    for row in pq.read_table(f"{delivery_dir}/gltrans.parquet").to_pylist():
        line = books.add(
            "gl_lines",
            **{column: row[source] for source, column, _ in LAYOUTS["gltrans"].columns},
        )
        line.line_id, line.sequence = line.line_id + shift, line.sequence + shift
    for row in pq.read_table(f"{delivery_dir}/yearperiod.parquet").to_pylist():
        [year] = books.find(
            "years", book_id=row["book_id"], year_id=row["yearperiod_id"]
        )
        year.is_closed = row["yearperiod_closed"]


def _inject_crash_on_append(monkeypatch, table: str) -> None:
    original_append_once = RunTable.append_once

    def failing_append(self, *args, **kwargs):
        if self.path.endswith(table):
            raise SimulatedCrash
        return original_append_once(self, *args, **kwargs)

    monkeypatch.setattr(RunTable, "append_once", failing_append)


def test_carry_forward_resumes_after_crashes(
    spark, export, target, output, monkeypatch
):
    books = example_books(1, 2)
    old_export = export(books)
    add_series(books, 1, 1, "took the sequence")
    _stage_series(books, 1, 2)
    books.find("items", book_id=1, side="AR", item_id=4)[0].paid = Decimal(20)
    new_export = export(books)

    after_close = {(1, FIRST): 8}
    after_refresh = {(1, "took the sequence"): 2, (3, FIRST): 8}
    for table, expected in (
        ("changes/items", after_close),
        ("carried/year_flags", after_refresh),
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            _inject_crash_on_append(patch, table)
            carry_forward(old_export, new_export, target, output, "a", notes=True)
        stored = open_ledger(spark, output, store=output)
        assert (_series(stored), _get_closed_years(stored)) == (
            expected,
            {(1, Y2018), (2, Y2018)},
        )

    run = carry_forward(old_export, new_export, target, output, "a", notes=True)
    assert collect_row_counts(run.moved_entries) == Counter([(1, 1, FIRST, 3, False)])
    old_total = Decimal("3224.50")
    corrected_total = Decimal("3204.50")
    assert sorted(collect_row_counts(run.summary)) == [
        (
            book_id,
            Y2018,
            "CREATED",
            FIRST,
            old_total,
            "REVERSED",
            FIRST,
            old_total,
            "CREATED",
            SECOND,
            new_total,
            True,
        )
        for book_id, new_total in ((1, corrected_total), (2, old_total))
    ]
    assert _series(run.refresh.before.ledger()) == after_close
    ledger = open_ledger(spark, output, store=output)
    assert _series(ledger) == after_refresh | {(4, FIRST): 8, (5, SECOND): 8}
    assert _series(ledger, 2) == {(1, FIRST): 8, (2, FIRST): 8, (3, SECOND): 8}
    assert max(collect_row_counts(ledger.gl_lines, "book_id", "line_id").values()) == 1
    pages_df = posted_note_pages(LedgerStore(ledger, output))
    assert set(collect_row_counts(pages_df, "book_id", "sequence")) == {
        (1, 3),
        (1, 5),
        (2, 1),
        (2, 3),
    }

    lines = collect_row_counts(ledger.gl_lines)
    balances_df = cash_basis_trial_balance(spark, output, output)
    rerun = refresh_loaded(new_export, output, "b")
    assert collect_row_counts(rerun.entries, "fate") == {("KEPT",): 6}
    assert (
        collect_row_counts(rerun.ledger.gl_lines),
        _get_closed_years(rerun.ledger),
    ) == (lines, _get_closed_years(ledger))
    assert collect_row_counts(
        cash_basis_trial_balance(spark, output, output)
    ) == collect_row_counts(balances_df)


def test_store_in_separate_directory_reflects_refresh(
    spark, export, target, tmp_path, output
):
    books = example_books(1)
    loaded_dir = str(tmp_path / "loaded")
    stale = load_ledger(export(books), loaded_dir, CLOSING_TABLES)
    close_years(stale, target, output, "a")
    reopen_years(stale, target, output, "a")
    with pytest.raises(ZeroDivisionError):
        close_years(stale, target, output, "b", before_closing=lambda lines: 1 / 0)
    _stage_series(books, 1, 1)
    refresh_loaded(export(books), loaded_dir, "july")

    loaded = open_loaded(spark, loaded_dir)
    with pytest.raises(ReuseError, match="refreshed after run close.b stopped"):
        close_years(loaded, target, output, "b")
    abandon_run(spark, output, "close.b")
    # The reversal's sequence is still unused, but it is renumbered to follow the entry it reverses.
    renumbered = {(3, FIRST): 8, (4, FIRST): 8}
    assert _series(open_ledger(spark, loaded_dir, store=output)) == renumbered
    assert _series(close_years(loaded, target, output, "c").ledger) == renumbered | {
        (5, SECOND): 8
    }
    stored_lines_df = LedgerStore(loaded, output).standing("gl_lines")
    reversed_ids = collect_row_counts(
        stored_lines_df.filter("sequence = 4"), "reversed_line_id"
    )
    assert reversed_ids == collect_row_counts(
        stored_lines_df.filter("sequence = 3"), "line_id"
    )

    with pytest.raises(ReuseError, match="open it again"):
        reopen_years(stale, target, output, "d")
    other_ledger = load_ledger(export(books), str(tmp_path / "other"), ["years"])
    with pytest.raises(ReuseError, match="another export or loaded ledger"):
        reopen_years(other_ledger, target, output, "d")


def test_interrupted_refresh_is_not_visible_and_can_be_abandoned(
    spark, export, target, output, monkeypatch
):
    books = example_books(1)
    loaded = load_ledger(export(books), output)
    assert hand_back(loaded, output, "nothing", f"{output}/inbox").lines.isEmpty()
    add_series(books, 1, 7, "never to be seen")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        _inject_crash_on_append(patch, "changes/years")
        refresh_loaded(export(books), output, "faulty")
    with pytest.raises(UnfinishedRunError, match="refresh.faulty"):
        close_years(loaded, target, output, "a")

    abandon_run(spark, output, "refresh.faulty")
    books.remove("gl_lines")
    add_series(books, 1, 8, "right")
    assert _series(refresh_loaded(export(books), output, "right").ledger) == {
        (8, "right"): 2
    }


def test_export_overrides_posted_series_and_defaults(export, output):
    books = example_books(1)
    prerequisites = (
        "EnableCustomerDeposits=t UseJournals=f MultiCompanyFinancialConsolidation=0"
    )
    for name, value in (pair.split("=") for pair in prerequisites.split()):
        books.add("settings", book_id=1, name=name, value=value)
    for name in ("arCashAdjAccntId", "apCashAdjAccntId"):
        books.remove("settings", name=name)
    for sequence in (7, 8):
        _stage_series(books, 1, sequence)
    loaded = load_ledger(export(books), output)
    post_staged_series(loaded, output, "a")
    install_defaults(loaded, DEFAULT_AS_OF, output, "a")

    books.remove("staged_lines", sequence=7)
    add_series(books, 1, 7, "edited and posted there")
    books.add("settings", book_id=1, name="arCashAdjAccntId", number=AR)
    refresh = refresh_loaded(export(books), output, "july")
    assert sorted(collect_row_counts(refresh.entries, "sequence", "fate")) == [
        (7, "EXPORTED"),
        (8, "KEPT"),
    ]
    assert _series(refresh.ledger) == {(7, "edited and posted there"): 2, (8, None): 2}
    settings = dict(refresh.ledger.settings.select("name", "number").collect())
    assert (settings["arCashAdjAccntId"], settings["apCashAdjAccntId"]) == (AR, -1)


def test_refresh_flags_conflicting_doc_number(spark, export, target, output, caplog):
    books = example_books(1, 2)
    loaded = load_ledger(export(books), output)
    store = LedgerStore(loaded, output)
    close_years(loaded, target, output, "a")
    assert _series(store.ledger()) == {(1, FIRST): 8}
    add_series(books, 1, 7, FIRST)
    entries_df = refresh_loaded(export(books), output, "july").entries
    assert sorted(collect_row_counts(entries_df, "book_id", "is_contested")) == [
        (1, True),
        (2, False),
    ]
    assert "1 stored entries share their number" in caplog.text
    with pytest.raises(ReuseError, match="open it again"), store.run("close", "late"):
        pytest.fail("a store that was opened before the refresh took a run")


def test_delivery_round_trip_creates_no_duplicates(
    spark, export, target, tmp_path, output, monkeypatch
):
    books = example_books(1, 2)
    inbox = str(tmp_path / "inbox")
    loaded = load_ledger(export(books), output)
    posted_df = close_years(loaded, target, output, "a", notes=True).lines
    original_write_as = handback._write_as

    def crash_before_writing_years(layout, rows, folder):
        if layout.table == "years":
            raise SimulatedCrash
        original_write_as(layout, rows, folder)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(handback, "_write_as", crash_before_writing_years)
        hand_back(loaded, output, "a", inbox)
    assert ready_deliveries(spark, inbox) == []
    main(
        [
            "hand_back_entries",
            output,
            "--output",
            output,
            "--run-id",
            "a",
            "--destination",
            inbox,
        ]
    )
    first_delivery = hand_back(loaded, output, "a", inbox)
    assert ready_deliveries(spark, inbox) == [first_delivery.folder]
    delivered_df = open_export(spark, first_delivery.folder).gl_lines
    assert (
        collect_row_counts(delivered_df)
        == collect_row_counts(first_delivery.lines)
        == collect_row_counts(posted_df, *delivered_df.columns)
    )
    assert collect_row_counts(first_delivery.years, "year_id", "is_closed") == {
        (Y2018, True): 2
    }

    # An export taken before the import renumbers book 1's entry, which must not be redelivered.
    add_series(books, 1, 1, "took the sequence")
    refresh_loaded(export(books), output, "early")
    second_delivery = hand_back(open_loaded(spark, output), output, "b", inbox)
    assert second_delivery.lines.isEmpty() and second_delivery.years.isEmpty()

    _import_delivery(books, first_delivery.folder.removeprefix("file:"), shift=100)
    next_export = export(books)
    refresh = refresh_loaded(next_export, output, "late")
    assert collect_row_counts(refresh.entries, "fate", "new_sequence") == {
        ("EXPORTED", 101): 2
    }
    for table in ("gl_lines", "years"):
        assert collect_row_counts(refresh.ledger.table(table)) == collect_row_counts(
            next_export.table(table)
        )
    assert posted_note_pages(refresh.after).isEmpty()

    reclose_years(open_loaded(spark, output), target.filter("book_id = 2"), output, "c")
    third_delivery = hand_back(open_loaded(spark, output), output, "c", inbox)
    assert collect_row_counts(third_delivery.summary, "sequence", "doc_number") == {
        (102, FIRST): 1,
        (103, SECOND): 1,
    }
    assert third_delivery.years.isEmpty()

    books.find("years", book_id=1, year_id=Y2018)[0].is_closed = False
    assert _get_closed_years(
        refresh_loaded(export(books), output, "reopened").ledger
    ) == {(2, Y2018)}


def test_reopened_year_stays_open_after_late_import_of_close(
    spark, export, target, tmp_path, output
):
    books = example_books(1)
    inbox = str(tmp_path / "inbox")
    loaded = load_ledger(export(books), output)
    close_years(loaded, target, output, "a")
    close_delivery = hand_back(loaded, output, "a", inbox)
    reopen_years(loaded, target, output, "a")
    refresh_loaded(export(books), output, "early")
    _import_delivery(books, close_delivery.folder.removeprefix("file:"), shift=1)
    ledger = refresh_loaded(export(books), output, "late").ledger
    assert (_series(ledger), _get_closed_years(ledger)) == (
        {(2, FIRST): 8, (3, FIRST): 8},
        set(),
    )
    reopen_delivery = hand_back(open_loaded(spark, output), output, "b", inbox)
    assert (
        collect_row_counts(reopen_delivery.lines, "sequence"),
        reopen_delivery.years.first().is_closed,
    ) == ({(3,): 8}, False)


def test_delivery_preserves_amounts_exceeding_export_precision(
    export, tmp_path, output
):
    books = example_books(1)
    inbox = str(tmp_path / "inbox")
    for item_id in (3, 4):
        books.find("items", side="AR", item_id=item_id)[0].amount = Decimal(9 * 10**15)
    ledger = export(books)
    posted_df = close_years(
        ledger, ledger.years.filter(f"year_id = {Y2018}"), output, "a"
    ).lines
    delivery = hand_back(ledger, output, "a", inbox)
    assert collect_row_counts(delivery.lines, "amount") == collect_row_counts(
        posted_df, "amount"
    )
    assert max(collect_row_counts(delivery.lines, "amount")) > (10**16,)
    with pytest.raises(ReuseError, match="serves another store"):
        hand_back(ledger, str(tmp_path / "other"), "a", inbox)
