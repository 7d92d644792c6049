"""Tests for posting staged series and installing default book settings."""

from __future__ import annotations

from datetime import date

from cashward import adjust_years, install_defaults, open_export, post_staged_series
from cashward.jobs.year_end import close_and_post_staged
from tests.support.books import Books
from tests.support.compare import collect_row_counts
from tests.support.example import AR, REVENUE, Y2018, add_series, example_books

LINE_COLUMNS = (
    "book_id",
    "sequence",
    "doc_number",
    "account_id",
    "amount",
    "dist_date",
    "notes",
)
SETTING_COLUMNS = ("book_id", "name", "value", "flag", "number")


def test_posts_only_valid_series_exactly_once(spark, messy_dir, output):
    ledger = open_export(spark, messy_dir)
    post_staged_series(ledger, output, "monday")
    retried_run = post_staged_series(ledger, output, "monday")

    staged_df = ledger.staged_lines.distinct().join(
        retried_run.outcomes, ["book_id", "sequence"]
    )
    valid_df = staged_df.filter("status = 'POSTED'")
    rejected_df = staged_df.filter("status != 'POSTED'")
    gl_lines_df = retried_run.ledger.gl_lines
    assert collect_row_counts(gl_lines_df, *LINE_COLUMNS) == collect_row_counts(
        ledger.gl_lines, *LINE_COLUMNS
    ) + collect_row_counts(valid_df, *LINE_COLUMNS)
    assert max(collect_row_counts(gl_lines_df, "book_id", "line_id").values()) == 1
    assert collect_row_counts(
        retried_run.rejected_lines, *LINE_COLUMNS, "status"
    ) == collect_row_counts(rejected_df, *LINE_COLUMNS, "status")

    next_run = post_staged_series(ledger, output, "tuesday")
    assert next_run.lines.isEmpty()


def test_close_skips_sequence_reserved_by_staged_series(spark, tmp_path, output):
    books = example_books(1)
    add_series(books, 1, 7, "posted")
    for line_id, (account_id, amount) in enumerate([(AR, 5), (REVENUE, -5)]):
        line = {"line_id": line_id, "account_id": account_id, "amount": amount}
        books.add("staged_lines", book_id=1, sequence=8, **line)
    ledger = open_export(spark, books.write(tmp_path))
    posted_df = close_and_post_staged(
        ledger, ledger.years.filter(f"year_id = {Y2018}"), output, "a"
    )
    assert sorted(
        collect_row_counts(posted_df, "origin", "sequence", "line_count")
    ) == [
        ("CLOSE", 9, 8),
        ("STAGED", 8, 2),
    ]


def test_export_without_staged_lines_can_be_adjusted(spark, tmp_path, output):
    ledger = open_export(spark, example_books(1).write(tmp_path))
    (tmp_path / "glseries.parquet").unlink()
    assert set(
        collect_row_counts(adjust_years(ledger, None, output, "a").lines, "sequence")
    ) == {(1,), (2,)}


def _add_book(books, book_id, open_years, use_journals="f"):
    prerequisites = {
        "EnableCustomerDeposits": "t",
        "UseJournals": use_journals,
        "MultiCompanyFinancialConsolidation": "0",
    }
    for name, value in prerequisites.items():
        books.add("settings", book_id=book_id, name=name, value=value)
    for year_id in open_years:
        date_range = {"start_date": "2018-01-01", "end_date": "2018-12-31"}
        books.add(
            "years", book_id=book_id, year_id=year_id, **date_range, is_closed=False
        )


def test_install_defaults_fills_only_missing_settings(spark, tmp_path, output):
    books = Books()
    _add_book(books, 1, open_years=[4])
    _add_book(books, 2, open_years=[4], use_journals="t")
    _add_book(books, 3, open_years=[4, 5])
    books.add("settings", book_id=1, name="isCashAccEnabled", flag=False)
    books.add("settings", book_id=1, name="arCashAdjAccntId", value="remark")
    ledger = open_export(spark, books.write(tmp_path))

    first_run = install_defaults(ledger, date(2018, 12, 31), output, "first")
    before = collect_row_counts(ledger.settings, *SETTING_COLUMNS)
    after = collect_row_counts(first_run.ledger.settings, *SETTING_COLUMNS)
    assert list(before - after) == [(1, "arCashAdjAccntId", "remark", None, None)]
    assert sorted((after - before).elements()) == [
        (1, "apCashAdjAccntId", None, None, -1),
        (1, "arCashAdjAccntId", "remark", None, -1),
        (1, "cashAccFirstYearPeriodId", None, None, 4),
        (1, "expCashAdjAccntId", None, None, -1),
        (1, "revCashAdjAccntId", None, None, -1),
    ]
    assert sorted(collect_row_counts(first_run.refused_books)) == [
        (2, "UseJournals fails"),
        (3, "the first year is ambiguous"),
    ]

    second_run = install_defaults(ledger, date(2018, 12, 31), output, "second")
    assert collect_row_counts(second_run.ledger.settings, *SETTING_COLUMNS) == after
