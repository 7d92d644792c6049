"""Tests for adjusting the example book and its variations, each a separate book in one ledger."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from cashward import adjust_years, open_export
from tests.support.compare import collect_row_counts
from tests.support.example import (
    AP,
    AR,
    EXPENSE,
    REVENUE,
    Y2016,
    Y2017,
    Y2018,
    add_series,
    example_books,
)

HEADING = "\n\nDocument Details:\n" + "-" * 45 + "\n"


def change(table, filters, **values):
    def apply(books, book_id):
        for row in books.find(table, book_id=book_id, **filters):
            vars(row).update(values)

    return apply


def remove(*tables, **filters):
    def apply(books, book_id):
        for table in tables:
            books.remove(table, book_id=book_id, **filters)

    return apply


def add_cash_memo(note="Unapplied from K-77", **overrides):
    def apply(books, book_id):
        change("items", {"side": "AR", "item_id": 5}, notes=note)(books, book_id)
        receipt = {
            "party_id": 1,
            "dist_date": "2018-03-01",
            "amount": "200.00",
            "is_void": False,
        }
        identifiers = {"receipt_id": 1, "funds_type": "K", "doc_number": "77"}
        books.add("receipts", book_id=book_id, **identifiers, **(receipt | overrides))

    return apply


def combine_changes(*changes):
    def apply(books, book_id):
        for apply_change in changes:
            apply_change(books, book_id)

    return apply


DEBIT_MEMO_FILTER = {"side": "AR", "item_id": 4}
ENABLED_SETTING_FILTER = {"name": "isCashAccEnabled"}
VARIATIONS = {
    "plain": combine_changes(),
    "disabled": change("settings", ENABLED_SETTING_FILTER, flag=False),
    "enabled is null": change("settings", ENABLED_SETTING_FILTER, flag=None),
    "unknown first year": change(
        "settings", {"name": "cashAccFirstYearPeriodId"}, number=99
    ),
    "cash memo": add_cash_memo(),
    "void receipt": add_cash_memo(is_void=True),
    "receipt may be void": add_cash_memo(is_void=None),
    "receipt for the balance": add_cash_memo(amount="120.00"),
    "note ends in a newline": add_cash_memo(note="Unapplied from K-77\n"),
    "open flag is null": change("items", DEBIT_MEMO_FILTER, is_open=None),
    "paid is null": change("items", DEBIT_MEMO_FILTER, paid=None),
    "reversed flag is null": change(
        "applications", {"side": "AR", "application_id": 2}, is_reversed=None
    ),
    "only a credit is open": combine_changes(
        remove("items", side="AR", item_id=3), remove("items", **DEBIT_MEMO_FILTER)
    ),
    "one number is null": change("items", DEBIT_MEMO_FILTER, doc_number=None),
    "all payable numbers are null": change("items", {"side": "AP"}, doc_number=None),
    "no periods": remove("periods"),
    "closed year": change("years", {"year_id": Y2018}, is_closed=True),
    "no documents": remove("items", "applications"),
    "account not chosen": change("settings", {"name": "expCashAdjAccntId"}, number=-1),
    "shared counter": change("years", {"year_id": Y2017}, end_date=date(2018, 1, 1)),
    "adjusted before": lambda books, book_id: add_series(
        books, book_id, 40, "CSHACC-2018-001"
    ),
}
BOOK_IDS = {name: book_id for book_id, name in enumerate(VARIATIONS)}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    books = example_books(*BOOK_IDS.values())
    for name, apply_variation in VARIATIONS.items():
        apply_variation(books, BOOK_IDS[name])
    data_dir = tmp_path_factory.mktemp("variations")
    ledger = open_export(spark, books.write(data_dir))
    return adjust_years(ledger, None, str(data_dir / "output"), "year-end", notes=True)


@pytest.fixture(scope="module")
def outcome(run):
    rows = {(row.book_id, row.year_id): row for row in run.outcomes.collect()}
    return lambda name, year_id=Y2018: rows[BOOK_IDS[name], year_id]


@pytest.fixture(scope="module")
def entry(run):
    rows = run.lines.collect()
    return lambda name, year_id=Y2018: {
        row.line_no: row
        for row in rows
        if (row.book_id, row.year_id) == (BOOK_IDS[name], year_id)
    }


def _summarize_postings(lines):
    return {
        line_no: (line.account_id, str(line.amount)) for line_no, line in lines.items()
    }


def test_posts_full_adjustment_entry(entry):
    assert _summarize_postings(entry("plain")) == {
        1: (AR, "1164.50"),
        2: (REVENUE, "-1164.50"),
        3: (AR, "-520.00"),
        4: (REVENUE, "520.00"),
        5: (AP, "-870.00"),
        6: (EXPENSE, "870.00"),
        7: (AP, "670.00"),
        8: (EXPENSE, "-670.00"),
    }
    assert {
        (line.doc_number, line.sequence, line.dist_date, line.source, line.doc_type)
        for line in entry("plain").values()
    } == {("CSHACC-2018-001", 2, date(2018, 12, 31), "G/L", "JE")}


def test_omits_lines_for_components_that_net_to_zero(entry):
    assert _summarize_postings(entry("plain", Y2017)) == {
        1: (AR, "440.00"),
        2: (REVENUE, "-440.00"),
        3: (AR, "-300.00"),
        4: (REVENUE, "300.00"),
    }


@pytest.mark.parametrize(
    ("line_no", "title", "details"),
    [
        (
            1,
            "AR Cash Accounting Adjustment; AR reversal",
            "I-102 / 2018-01-01 / 1,234.50\n"
            "D-103 / 2018-12-31 / 50.00\n"
            "C-104 / 2018-03-01 / -120.00\n",
        ),
        (
            4,
            "Rev. Cash Accounting Adjustment; Open Last Year/Closed This Year",
            "K-502 / 2017-12-31 / 400.00 applied to I-101 / 2017-12-31 on 2017-12-31\n"
            "C-104 / 2018-03-01 / 80.00 applied to I-101 / 2017-12-31 on 2018-03-05\n"
            "R-105 / 2018-04-01 / 40.00 applied to I-101 / 2017-12-31 on 2018-04-02\n",
        ),
        (
            6,
            "Exp. Cash Accounting Adjustment; AP reversal",
            "V-201 / 2018-06-01 / 900.00\n"
            "C-202 / 2018-07-01 / -40.00\n"
            "D-203 / 2018-08-01 / 10.00\n",
        ),
        (
            7,
            "AP Cash Accounting Adjustment; Open Last Year/Closed This Year",
            "K-601 / 2018-01-02 / 610.00 applied to V-200 / 2017-10-01 on 2018-01-02\n"
            "C-202 / 2018-07-01 / 60.00 applied to V-200 / 2017-10-01 on 2018-07-02\n"
            "R-602 / 2018-09-01 / 30.00 applied to V-200 / 2017-10-01 on 2018-09-01\n",
        ),
    ],
    ids=[
        "receivables open",
        "receivables settled",
        "payables open",
        "payables settled",
    ],
)
def test_notes_list_document_details(entry, line_no, title, details):
    assert (
        entry("plain")[line_no].notes
        == f"Year Ending 2018-12-31 {title}{HEADING}{details}"
    )


@pytest.mark.parametrize(
    ("name", "year_id", "status"),
    [
        ("plain", Y2016, "NOT_ELIGIBLE"),
        ("disabled", Y2018, "NOT_ELIGIBLE"),
        ("enabled is null", Y2018, "NOT_ELIGIBLE"),
        ("unknown first year", Y2018, "NOT_ELIGIBLE"),
        ("cash memo", Y2018, "BLOCKED"),
        ("cash memo", Y2017, "BLOCKED"),
        ("no documents", Y2018, "NO_ADJUSTMENT"),
        ("no periods", Y2018, "PERIOD_ERROR"),
        ("closed year", Y2018, "PERIOD_ERROR"),
        ("account not chosen", Y2018, "ACCOUNT_ERROR"),
        ("shared counter", Y2018, "NUMBER_CONFLICT"),
        ("shared counter", Y2017, "NUMBER_CONFLICT"),
    ],
)
def test_rejected_years_post_no_lines(outcome, entry, name, year_id, status):
    row = outcome(name, year_id)
    assert (row.status, row.doc_number, row.sequence, row.line_count) == (
        status,
        None,
        None,
        0,
    )
    assert not entry(name, year_id)


def test_unused_account_need_not_be_configured(outcome):
    assert outcome("account not chosen", Y2017).status == "CREATED"


@pytest.mark.parametrize(
    "name",
    [
        "void receipt",
        "receipt may be void",
        "receipt for the balance",
        "note ends in a newline",
    ],
)
def test_only_exact_receipt_match_blocks_book(outcome, name):
    assert outcome(name).status == "CREATED"


@pytest.mark.parametrize(
    ("name", "line_no", "amount"),
    [
        ("open flag is null", 1, "1114.50"),
        ("paid is null", 1, "1114.50"),
        ("reversed flag is null", 4, "120.00"),
        ("only a credit is open", 1, "-120.00"),
        ("one number is null", 1, "1164.50"),
        ("all payable numbers are null", 6, "870.00"),
    ],
)
def test_line_amounts_for_edge_cases(entry, name, line_no, amount):
    assert entry(name)[line_no].amount == Decimal(amount)


def test_notes_omit_documents_with_null_fields(entry):
    assert entry("one number is null")[1].notes.endswith(
        "1,234.50\nC-104 / 2018-03-01 / -120.00\n"
    )
    assert entry("all payable numbers are null")[5].notes is None


def test_existing_adjustment_does_not_block_new_entry(outcome, entry):
    row = outcome("adjusted before")
    assert (row.doc_number, row.sequence) == ("CSHACC-2018-002", 42)
    assert _summarize_postings(entry("adjusted before")) == _summarize_postings(
        entry("plain")
    )


def test_adjustment_does_not_close_years(run):
    closed_years_df = run.ledger.years.filter("is_closed")
    assert collect_row_counts(closed_years_df, "book_id") == Counter(
        [(BOOK_IDS["closed year"],)]
    )
