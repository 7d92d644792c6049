"""Generate random books with many edge cases. All values, even malformed ones, are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from random import Random

from tests.support.books import Books

_ACCOUNTS = [
    (1, "A", "ar"),
    (2, "L", "ap"),
    (3, "R", None),
    (4, "R", None),
    (5, "E", None),
]
_YEAR_RANGES = [
    ("2019-01-01", "2019-12-31"),
    ("2020-01-01", "2020-12-31"),
    ("2021-01-01", "2021-06-30"),
    ("2021-07-01", "2021-12-31"),
    ("2022-01-01", "2022-12-31"),
]
_EDGE_CASE_YEAR_RANGES = [
    ("2020-07-01", "2021-06-30"),
    ("2021-12-31", "2021-12-31"),
    ("2021-07-01", "2020-12-31"),
    ("2022-07-01", "9999-12-31"),
]
_DAYS = [
    date(year, month, day)
    for year in range(2018, 2024)
    for month, day in ((1, 1), (3, 15), (6, 30), (7, 1), (12, 31))
]
_AMOUNTS = ["10.00", "25.50", "100.00", "1234.50"]
_EDGE_CASE_AMOUNTS = ["0.00", "0.01", "-40.00", "-0.05", "9999999999999999.99", None]
_DOC_NUMBERS = ["1", "2", "A-1", "b-2"]
_EDGE_CASE_DOC_NUMBERS = [
    " a-1 ",
    "",
    " ",
    "straße",
    "STRASSE",
    "1\t",
    "a\nb",
    "請求書",
    "x / 2020-01-01",
    None,
]
_EDGE_CASE_SUFFIXES = "-998,-999,-000,-ABC,,-9,-1001,-002 ,-005\n,1-003,-📦01".split(
    ","
)
_EDGE_CASE_PREFIXES = ["cshacc-", "CSHacc-", " CSHACC-", "CſHACC-"]
_DETAILS = [
    "I-1 / 2020-01-01 / 1,234.50",
    "K-2 / 2021-03-15 / -0.05 applied to I-1 / 2020-01-01 on 2021-03-15",
    "a / 2020-01-01 / 1.00 applied to b / 2020-01-02 / 2.00",
    "a / 2020-01-01 / x / 2020-13-45 / 999,999,999,999,999.99",
    "I-3 / 2020-01-01 / 5.00 applied to ",
    "I-4 / 2020-01-01 / 1234.50",
    "I-5 / 2020-01-01 / 5.00\r",
    "$1\\ \r / 2020-01-01 / 5.00",
    "",
]


def generate_messy_books(seed: int, book_count: int = 40) -> Books:
    generator = _MessyBooksGenerator(seed)
    for book_id in range(book_count):
        generator.add_book(book_id)
    return generator.books


class _MessyBooksGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.books = Books()
        self.request_ids = count()
        self.book_id = 0
        for account_id, account_type, role in [*_ACCOUNTS, (6, None, None)]:
            self.books.add(
                "accounts",
                account_id=account_id,
                account_type=account_type,
                account_role=role,
            )

    def add_book(self, book_id: int) -> None:
        self.book_id = book_id
        year_ids = self._calendar()
        self._settings(year_ids)
        for side in ("AR", "AP"):
            self._applications(side, self._items(side))
        self._receipts()
        self._ledger_lines()
        self._requests(year_ids)

    def _add(self, table: str, **values):
        return self.books.add(table, book_id=self.book_id, **values)

    def _add_maybe_twice(self, table: str, **values) -> None:
        for _ in range(self._pick([1], [2, 3])):
            self._add(table, **values)

    def _pick(self, typical, edge_cases=(None,), odds: float = 0.12):
        return self.random.choice(
            edge_cases if self.random.random() < odds or not typical else typical
        )

    def _amount(self):
        return self._pick(_AMOUNTS, _EDGE_CASE_AMOUNTS)

    def _account(self):
        return self._pick([1, 2, 3, 4, 5], [6, 77, -1, None], odds=0.06)

    def _calendar(self) -> list[int]:
        year_ranges = [bounds for bounds in _YEAR_RANGES if self.random.random() < 0.9]
        year_ranges += [
            bounds for bounds in _EDGE_CASE_YEAR_RANGES if self.random.random() < 0.2
        ]
        year_ranges = self._pick([year_ranges], [[]], odds=0.05)
        year_ids = self.random.sample(range(20), len(year_ranges))
        period_ids = iter(self.random.sample(range(100), 60))
        for year_id, (start, end) in zip(year_ids, year_ranges, strict=True):
            closed = self._pick([True, False])
            self._add(
                "years",
                year_id=year_id,
                start_date=start,
                end_date=end,
                is_closed=closed,
            )
            for _ in range(self._pick([1, 2, 3], [0], odds=0.2)):
                self._add(
                    "periods",
                    period_id=next(period_ids),
                    year_id=self._pick([year_id], [None, 99], odds=0.05),
                    start_date=self._pick([start, self._pick(_DAYS)]),
                    end_date=self._pick([end], [None, *_DAYS[-3:]]),
                    is_closed=self._pick([True, False]),
                )
        return year_ids

    def _settings(self, year_ids: list[int]) -> None:
        settings = {
            "isCashAccEnabled": {
                "flag": self._pick([True], [False, None]),
                "number": 5,
            },
            "cashAccFirstYearPeriodId": {
                "number": self._pick(year_ids[:2], [None, 99])
            },
            "EnableCustomerDeposits": {
                "value": self._pick(["t", "True"], [" t", "", None])
            },
            "UseJournals": {"value": self._pick(["f", "F\n"], ["t", "\nf", None])},
            "MultiCompanyFinancialConsolidation": {
                "value": self._pick(["0", " -00\n"], ["0.0", "1", "0\n1", "٠", ""])
            },
        }
        for account in ("ar", "rev", "ap", "exp"):
            settings[f"{account}CashAdjAccntId"] = {
                "number": self._account(),
                "value": "x",
            }
        for name, values in settings.items():
            self._add(
                "settings", name=self._pick([name], [name.lower()], odds=0.03), **values
            )

    def _items(self, side: str) -> list:
        invoice_type = "I" if side == "AR" else "V"
        items = []
        for item_id in [*range(-2, 30), 5000, 9000, 2**62]:
            day = self._pick(_DAYS, odds=0.04)
            amount = self._amount()
            item = self._add(
                "items",
                side=side,
                item_id=item_id,
                party_id=self._pick([1, 1, 1, *range(2, 9)]),
                doc_type=self._pick(
                    [invoice_type, invoice_type, "C", "D", "R"],
                    ["I", "V", "c", "C ", "", None],
                ),
                doc_number=self._pick(_DOC_NUMBERS, _EDGE_CASE_DOC_NUMBERS, odds=0.3),
                doc_date=self._pick([day], [None, *_DAYS], odds=0.3),
                dist_date=day,
                amount=amount,
                paid=self._pick(["0.00", "10.00", amount], _EDGE_CASE_AMOUNTS),
                is_open=self._pick([True, True, False]),
            )
            items.append(item)
        return items

    def _applications(self, side: str, items: list) -> None:
        for application_id in self.random.sample(range(-5000, 10000), 45):
            source, target = self.random.choices(items, k=2)
            day = self._pick(_DAYS + [source.dist_date] * 15, odds=0.04)
            self._add(
                "applications",
                side=side,
                application_id=application_id,
                source_item_id=self._pick([source.item_id], [None, -1, 777], odds=0.5),
                source_doc_type=self._pick(["K", "K", "C", "R"], ["k", "", None]),
                source_doc_number=self._pick(_DOC_NUMBERS, _EDGE_CASE_DOC_NUMBERS),
                target_item_id=self._pick([target.item_id], [None, -1, 777]),
                target_doc_type=self._pick([target.doc_type], ["D", None]),
                target_doc_number=self._pick(
                    [target.doc_number], _EDGE_CASE_DOC_NUMBERS
                ),
                target_paid=self._amount(),
                dist_date=day if side == "AR" else None,
                post_date=self._pick([day], [None, *_DAYS], odds=0.3),
                is_reversed=self._pick([False], [True, None]),
            )

    def _receipts(self) -> None:
        receipt_ids = count()

        def add_receipt(party_id, day, amount, number) -> None:
            self._add_maybe_twice(
                "receipts",
                receipt_id=next(receipt_ids),
                party_id=self._pick([party_id], [None, 2]),
                dist_date=self._pick([day], [None, _DAYS[0]]),
                funds_type=self._pick(["K"], ["k", None]),
                doc_number=number,
                amount=self._pick([amount], _EDGE_CASE_AMOUNTS),
                is_void=self._pick([False], [True, None], odds=0.3),
            )

        ar_filter = {"book_id": self.book_id, "side": "AR"}
        for memo in self.books.find("items", **ar_filter, doc_type="C"):
            number = self._pick(_DOC_NUMBERS, _EDGE_CASE_DOC_NUMBERS)
            note = f"Unapplied from K-{number}"
            memo.notes = self._pick(
                [f"{note}\n", f"\t{note.upper()}", None], [note], odds=0.15
            )
            for _ in range(self._pick([1], [2])):
                add_receipt(memo.party_id, memo.dist_date, memo.amount, number)
        for payment in self.books.find(
            "applications", **ar_filter, source_doc_type="K"
        ):
            add_receipt(
                1, payment.dist_date, payment.target_paid, payment.source_doc_number
            )

    def _ledger_lines(self) -> None:
        line_ids = count(self.random.randrange(-5, 5))
        series_count = self._pick([35], [0], odds=0.05)
        sequences = self.random.sample([*range(-3, 60), 10**10, 10**12], series_count)
        items = self.books.find("items", book_id=self.book_id)
        for sequence in sequences:
            item = self.random.choice(items)
            suffix = self._pick(["-001", "-001", "-002"], _EDGE_CASE_SUFFIXES, odds=0.3)
            prefix = self._pick(["CSHACC-"], _EDGE_CASE_PREFIXES)
            adjustment_number = (
                f"{prefix}{self._pick([2020, 2021, 2022], ['', 'ABCD'], 0.05)}{suffix}"
            )
            number = self._pick([item.doc_number], [adjustment_number], odds=0.15)
            details = "\n".join(
                ["Document Details:", *self.random.choices(_DETAILS, k=4)]
            )
            for line in self._series(line_ids, sequence):
                self._add(
                    "gl_lines",
                    **line,
                    source=self._pick(
                        ["A/R" if item.side == "AR" else "A/P"], ["G/L", None]
                    ),
                    doc_number=self._pick([number], odds=0.04),
                    dist_date=self._pick([item.dist_date], odds=0.04),
                    notes=self._pick([details], [None, _DETAILS[0]]),
                    created_at=self._pick([f"{self.random.choice(_DAYS)} 23:30:00"]),
                )
        for sequence in self.random.sample([*range(-6, 70), 10**11], 12):
            for line in self._series(line_ids, sequence):
                self._add_maybe_twice(
                    "staged_lines", **line, dist_date=self._pick(_DAYS)
                )

    def _series(self, line_ids, sequence: int):
        for _ in range(self._pick([1], [2, 5])):
            amount = Decimal(self.random.choice(_AMOUNTS))
            for signed_amount in (amount, -amount):
                yield {
                    "line_id": next(line_ids),
                    "sequence": sequence,
                    "account_id": self._account(),
                    "amount": self._pick(
                        [signed_amount], _EDGE_CASE_AMOUNTS, odds=0.05
                    ),
                }

    def _requests(self, year_ids: list[int]) -> None:
        for _ in range(self._pick([8], [120], odds=0.5)):
            self._add_maybe_twice(
                "requests",
                request_id=next(self.request_ids),
                year_id=self._pick(year_ids, [99], odds=0.04),
                action=self._pick(
                    ["close", "reopen"], ["CLOSE", "preview", None], odds=0.06
                ),
                requested_at=datetime(2025, 7, 1)
                + timedelta(hours=self.random.randrange(60)),
            )
