"""A small synthetic book whose expected adjustments were calculated by hand."""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from tests.support.books import Books

# Year IDs are deliberately not in chronological order.
Y2016, Y2017, Y2018 = 30, 10, 20
AR, REVENUE, AP, EXPENSE = 1190, 4990, 2190, 6990

_ITEMS = [
    ("AR", 0, "C", "900", "2018-02-01", "15.00", "15.00", False),
    ("AR", 1, "I", "100", "2016-11-15", "300.00", "300.00", False),
    ("AR", 2, "I", "101", "2017-12-31", "1000.00", "560.00", True),
    ("AR", 3, "I", "102", "2018-01-01", "2000.00", "765.50", True),
    ("AR", 4, "D", "103", "2018-12-31", "50.00", "0.00", True),
    ("AR", 5, "C", "104", "2018-03-01", "200.00", "80.00", True),
    ("AR", 6, "R", "105", "2018-04-01", "500.00", "40.00", True),
    ("AR", 7, "C", "106", "2017-06-01", "25.00", "25.00", False),
    ("AR", 8, "I", "107", "2016-03-01", "45.00", "0.00", True),
    ("AP", 1, "V", "200", "2017-10-01", "700.00", "700.00", False),
    ("AP", 2, "V", "201", "2018-06-01", "900.00", "0.00", True),
    ("AP", 3, "C", "202", "2018-07-01", "100.00", "60.00", True),
    ("AP", 4, "D", "203", "2018-08-01", "10.00", "0.00", True),
    ("AP", 5, "V", "204", "2017-05-01", "70.00", "0.00", True),
    ("AP", 6, "C", "205", "2017-05-02", "70.00", "0.00", True),
]
_ITEM_COLUMNS = "side item_id doc_type doc_number dist_date amount paid is_open".split()

_APPLICATIONS = [
    ("AR", 1, None, "K", "501", 1, "300.00", "2017-01-20", "2017-01-20", False),
    ("AR", 2, None, "K", "502", 2, "400.00", "2018-01-01", "2017-12-31", False),
    ("AR", 3, 5, "C", "104", 2, "80.00", "2018-03-05", "2018-03-05", False),
    ("AR", 4, 6, "R", "105", 2, "40.00", "2018-04-02", "2018-04-02", False),
    ("AR", 5, 7, "C", "106", 2, "25.00", "2018-05-01", "2018-05-01", False),
    ("AR", 6, 0, "C", "900", 2, "15.00", "2018-05-02", "2018-05-02", False),
    ("AR", 7, None, "K", "503", 2, "99.00", "2018-06-01", "2018-06-01", True),
    ("AR", 8, None, "K", "504", 3, "765.50", "2018-07-01", "2018-07-01", False),
    ("AP", 1, None, "K", "601", 1, "610.00", None, "2018-01-02", False),
    ("AP", 2, 3, "C", "202", 1, "60.00", None, "2018-07-02", False),
    ("AP", 3, None, "R", "602", 1, "30.00", None, "2018-09-01", False),
]
_APPLICATION_COLUMNS = (
    "side application_id source_item_id source_doc_type source_doc_number target_item_id"
    " target_paid dist_date post_date is_reversed"
).split()


def example_books(*book_ids: int) -> Books:
    """Build one example book per ID, with three open years and cash-basis accounting from 2017."""
    books = Books()
    for account_id, account_type in (
        (AR, "A"),
        (REVENUE, "R"),
        (AP, "L"),
        (EXPENSE, "E"),
    ):
        books.add("accounts", account_id=account_id, account_type=account_type)
    for book_id in book_ids:
        _add_setup(books, book_id)
        _add_documents(books, book_id)
    return books


def add_series(books: Books, book_id: int, sequence: int, doc_number: str) -> None:
    """Post a balanced two-line series on the last day of 2018."""
    for offset, (account_id, amount) in enumerate(((AR, 100), (REVENUE, -100))):
        books.add(
            "gl_lines",
            book_id=book_id,
            line_id=2 * sequence + offset,
            sequence=sequence,
            doc_number=doc_number,
            account_id=account_id,
            amount=amount,
            dist_date="2018-12-31",
        )


def _add_setup(books: Books, book_id: int) -> None:
    books.add("settings", book_id=book_id, name="isCashAccEnabled", flag=True)
    numeric_settings = {
        "cashAccFirstYearPeriodId": Y2017,
        "arCashAdjAccntId": AR,
        "revCashAdjAccntId": REVENUE,
        "apCashAdjAccntId": AP,
        "expCashAdjAccntId": EXPENSE,
    }
    for name, number in numeric_settings.items():
        books.add("settings", book_id=book_id, name=name, number=number)
    for year, year_id in ((2016, Y2016), (2017, Y2017), (2018, Y2018)):
        key = {"book_id": book_id, "year_id": year_id}
        start, end = date(year, 1, 1), date(year, 12, 31)
        books.add("years", **key, start_date=start, end_date=end, is_closed=False)
        for month in range(1, 13):
            start = date(year, month, 1)
            end = date(year, month, monthrange(year, month)[1])
            period = {
                "period_id": year * 100 + month,
                "start_date": start,
                "end_date": end,
            }
            books.add("periods", **key, **period, is_closed=True)


def _add_documents(books: Books, book_id: int) -> None:
    for values in _ITEMS:
        item = dict(zip(_ITEM_COLUMNS, values, strict=True))
        books.add(
            "items", book_id=book_id, party_id=1, doc_date=item["dist_date"], **item
        )
    for values in _APPLICATIONS:
        row = dict(zip(_APPLICATION_COLUMNS, values, strict=True))
        [target] = books.find(
            "items", book_id=book_id, side=row["side"], item_id=row["target_item_id"]
        )
        target_fields = {
            "target_doc_type": target.doc_type,
            "target_doc_number": target.doc_number,
        }
        books.add("applications", book_id=book_id, **row, **target_fields)
