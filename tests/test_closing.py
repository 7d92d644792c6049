"""Tests for the stored ledger state after close, reopen and reversal, including crash recovery."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cashward import (
    LedgerStore,
    close_years,
    load_ledger,
    open_export,
    open_loaded,
    reclose_years,
    reopen_years,
    reverse_adjustments,
)
from cashward.jobs import closing
from cashward.jobs.posting import InvalidSeriesError
from cashward.sources import files
from cashward.sources.run_table import RunTable
from cashward.sources.runs import UnfinishedRunError
from tests.support.compare import collect_row_counts
from tests.support.example import Y2018, add_series, example_books

FIRST = "CSHACC-2018-001"
SECOND = "CSHACC-2018-002"


@pytest.fixture
def ledger(spark, tmp_path):
    return open_export(spark, example_books(1, 2).write(tmp_path))


@pytest.fixture
def target(spark):
    return spark.sql(f"SELECT 1 AS book_id, {Y2018} AS year_id")


def _series(ledger):
    return collect_row_counts(ledger.gl_lines, "book_id", "sequence", "doc_number")


def _get_closed_years(ledger):
    return set(
        collect_row_counts(ledger.years.filter("is_closed"), "book_id", "year_id")
    )


def test_reclose_reverses_and_replaces_entry(ledger, target, output):
    closed = close_years(ledger, target.union(target), output, "january", notes=True)
    assert collect_row_counts(closed.lines, "contains(notes, 'Document Details:')") == {
        (True,): 8
    }
    assert _get_closed_years(closed.ledger) == {(1, Y2018)}

    # Passing the stored ledger back in must not double-count its lines.
    reclose_years(closed.ledger, target, output, "march")
    reopened, reclosed = reclose_years(ledger, target, output, "march")

    final_ledger = reclosed.ledger
    assert _series(final_ledger) == {
        (1, 1, FIRST): 8,
        (1, 2, FIRST): 8,
        (1, 3, SECOND): 8,
    }
    assert sorted(collect_row_counts(final_ledger.gl_lines, "line_id")) == [
        (line_id,) for line_id in range(1, 25)
    ]
    assert collect_row_counts(
        reopened.lines, "reversed_line_id", "account_id", "-amount"
    ) == collect_row_counts(closed.lines, "line_id", "account_id", "amount")
    assert _get_closed_years(final_ledger) == {(1, Y2018)}
    assert collect_row_counts(final_ledger.periods) == collect_row_counts(
        ledger.periods
    )


def test_store_rejects_derived_ledger_as_base(ledger, output):
    filtered_ledger = LedgerStore(ledger, output).ledger().for_books([1])
    with pytest.raises(ValueError, match="pass the export"):
        LedgerStore(filtered_ledger, output)


def test_reversal_is_idempotent(spark, tmp_path, output):
    books = example_books(1)
    add_series(books, 1, 7, FIRST)
    ledger = open_export(spark, books.write(tmp_path))
    reverse_adjustments(ledger, None, output, "first")
    second_run = reverse_adjustments(ledger, None, output, "second")
    assert second_run.lines.isEmpty()
    net_amounts_df = second_run.ledger.gl_lines.groupBy("account_id").sum("amount")
    assert [net for _, net in net_amounts_df.collect()] == [0, 0]


def test_store_can_be_compacted_into_new_base_ledger(spark, tmp_path, output):
    books = example_books(1)
    add_series(books, 1, 7, FIRST)
    run = reverse_adjustments(
        open_export(spark, books.write(tmp_path)), None, output, "a"
    )
    load_ledger(run.ledger, str(tmp_path / "folded"))
    compacted = open_loaded(spark, str(tmp_path / "folded"))
    assert _series(compacted) == {(1, 7, FIRST): 2, (1, 8, FIRST): 2}
    assert reverse_adjustments(
        compacted, None, str(tmp_path / "next"), "b"
    ).lines.isEmpty()


def test_close_recovers_from_crash_at_each_write(ledger, target, output, monkeypatch):
    original_append_once = RunTable.append_once

    def close_with_write_failure(failing_table):
        def failing_append(table, run_id, build, **kwargs):
            condition = (
                "raise_error('lost')" if table.path.endswith(failing_table) else "true"
            )
            return original_append_once(
                table, run_id, lambda: build().filter(condition), **kwargs
            )

        with monkeypatch.context() as patch, pytest.raises(
            (PySparkException, Py4JJavaError)
        ):
            patch.setattr(RunTable, "append_once", failing_append)
            close_years(ledger, target, output, "january")
        return LedgerStore(ledger, output).ledger()

    stored = close_with_write_failure("gl_lines")
    assert (_series(stored), _get_closed_years(stored)) == (Counter(), set())
    stored = close_with_write_failure("year_flags")
    assert (_series(stored), _get_closed_years(stored)) == ({(1, 1, FIRST): 8}, set())

    with pytest.raises(UnfinishedRunError, match="close.january"):
        reopen_years(ledger, target, output, "february")

    run = close_years(ledger, target, output, "january")
    assert (_series(run.ledger), _get_closed_years(run.ledger)) == (
        {(1, 1, FIRST): 8},
        {(1, Y2018)},
    )
    files_before = set(Path(output).rglob("*"))
    rerun = close_years(ledger, target, output, "january")
    assert set(Path(output).rglob("*")) == files_before
    assert collect_row_counts(rerun.outcomes, "status", "line_count") == Counter(
        [("CREATED", 8)]
    )


def test_run_aborts_when_concurrent_run_starts_first(
    spark, ledger, output, monkeypatch
):
    store = LedgerStore(ledger, output)
    original_touch = files.touch

    def touch_after_concurrent_run(_spark, path):
        original_touch(spark, f"{output}/runs/turns/1/close.rival@1")
        return original_touch(spark, path)

    with monkeypatch.context() as patch, pytest.raises(
        UnfinishedRunError, match="close.rival"
    ):
        patch.setattr(files, "touch", touch_after_concurrent_run)
        with store.run("close", "late"):
            pytest.fail("both runs started")
    with store.run("close", "rival") as run_name:
        assert run_name == "close.rival"


def test_unbalanced_entry_is_not_written(ledger, target, output, monkeypatch):
    original_entry_lines = closing.entry_lines
    monkeypatch.setattr(
        closing,
        "entry_lines",
        lambda df: original_entry_lines(df).filter("line_no > 1"),
    )
    with pytest.raises(InvalidSeriesError, match="UNBALANCED"):
        close_years(ledger, target, output, "january")
    stored = LedgerStore(ledger, output).ledger()
    assert (_series(stored), _get_closed_years(stored)) == (Counter(), set())
