"""Reusing a run id or folder with different input raises, and a failed run can be abandoned."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from cashward import (
    LedgerStore,
    abandon_run,
    close_years,
    load_ledger,
    open_export,
    open_loaded,
    refresh_loaded,
)
from cashward.cli import main
from cashward.jobs import queries
from cashward.sources.claims import ReuseError
from cashward.sources.runs import UnfinishedRunError
from cashward.sources.schemas import LAYOUTS
from tests.support.compare import collect_row_counts
from tests.support.example import Y2017, Y2018, add_series, example_books


@pytest.fixture
def data_dir(tmp_path) -> str:
    return example_books(1, 2).write(tmp_path / "export")


@pytest.fixture
def later_dir(tmp_path) -> str:
    """Export the same books with a series added, an item updated, one deleted and a year closed."""
    books = example_books(1, 2)
    add_series(books, 1, 7, "later")
    books.find("items", book_id=1, side="AR", item_id=4)[0].paid = None
    books.remove("items", book_id=2, side="AP", item_id=4)
    books.find("years", book_id=2, year_id=Y2017)[0].is_closed = True
    return books.write(tmp_path / "later")


def test_run_id_reuse_requires_identical_inputs(spark, data_dir, later_dir, output):
    expected = collect_row_counts(
        queries.close_year(spark, data_dir, output, "a", years=[(1, Y2018)])
    )
    with pytest.raises(ReuseError, match="other years"):
        queries.close_year(spark, data_dir, output, "a", years=[(2, Y2018)])
    with pytest.raises(ReuseError, match="other options"):
        queries.close_year(spark, data_dir, output, "a", years=[(1, Y2018)], notes=True)
    with pytest.raises(ReuseError, match="another export"):
        queries.close_year(spark, later_dir, output, "b", years=[(1, Y2018)])

    retry_df = queries.close_year(spark, data_dir, output, "a", years=[(1, Y2018)] * 2)
    assert collect_row_counts(retry_df) == expected
    assert (
        LedgerStore(open_export(spark, data_dir), output).ledger().gl_lines.count() == 8
    )


def test_rerunning_finished_replay_with_new_requests_raises(spark, tmp_path, output):
    books = example_books(1)
    queries.replay_year_requests(spark, books.write(tmp_path), output, "a")
    request = {"request_id": 1, "action": "close", "requested_at": "2019-01-01"}
    books.add("requests", book_id=1, year_id=Y2018, **request)
    pq.write_table(
        books.exported(LAYOUTS["yearrequest"]), tmp_path / "yearrequest.parquet"
    )
    with pytest.raises(ReuseError, match="ended before these requests came"):
        queries.replay_year_requests(spark, str(tmp_path), output, "a")


def test_close_requires_run_id_and_install_requires_as_of_date(spark, data_dir, output):
    with pytest.raises(ValueError, match="run_id"):
        queries.close_year(spark, data_dir, output)
    with pytest.raises(ValueError, match="as_of"):
        queries.install_settings(spark, data_dir, output, "a")
    queries.install_settings(spark, data_dir, output, "a", date(2018, 1, 1))
    with pytest.raises(ReuseError, match="other options"):
        queries.install_settings(spark, data_dir, output, "a", date(2017, 1, 1))


def test_loaded_folder_accepts_new_export_only_via_refresh(
    spark, data_dir, later_dir, output
):
    tables = ["years", "items", "applications", "receipts", "gl_lines"]
    old_export = open_export(spark, data_dir)
    new_export = open_export(spark, later_dir)
    load_ledger(old_export, output, tables)
    with pytest.raises(ReuseError, match="another export"):
        load_ledger(new_export, output, tables)

    refresh_loaded(new_export, output, "july")
    summary_df = refresh_loaded(new_export, output, "july").summary.filter(
        "inserted + updated > 0"
    )
    counts = collect_row_counts(
        summary_df, "book_id", "table_name", "inserted", "updated", "unchanged"
    )
    assert counts == Counter([(1, "gltrans", 2, 0, 0), (1, "aropen", 0, 1, 8)])
    with pytest.raises(ReuseError, match="another export"):
        refresh_loaded(old_export, output, "july")
    assert all(
        df.isEmpty()
        for df in refresh_loaded(new_export, output, "august").changes.values()
    )
    for table in tables:
        assert collect_row_counts(
            open_loaded(spark, output).table(table)
        ) == collect_row_counts(new_export.table(table))


def test_abandoned_close_leaves_no_rows_and_releases_doc_number(
    spark, data_dir, output
):
    ledger = open_export(spark, data_dir)
    target_df = ledger.years.filter(f"book_id = 1 AND year_id = {Y2018}")
    with pytest.raises(ZeroDivisionError):
        close_years(
            ledger, target_df, output, "failed", before_closing=lambda lines: 1 / 0
        )
    with pytest.raises(UnfinishedRunError, match="close.failed"):
        close_years(ledger, target_df, output, "next")

    main(["abandon_run", output, "close.failed"])
    abandon_run(spark, output, "close.failed")
    assert LedgerStore(ledger, output).ledger().gl_lines.isEmpty()
    closed_ledger = close_years(ledger, target_df, output, "next").ledger
    assert collect_row_counts(closed_ledger.gl_lines, "sequence", "doc_number") == {
        (1, "CSHACC-2018-001"): 8
    }

    with pytest.raises(ReuseError, match="abandoned"):
        close_years(ledger, target_df, output, "failed")
    with pytest.raises(ValueError, match="has finished"):
        abandon_run(spark, output, "close.next")
    with pytest.raises(ValueError, match="no unfinished run"):
        abandon_run(spark, output, "close.mistyped")
