"""Brute-force reference implementation that closes and reopens one fiscal year at a time."""

from __future__ import annotations

import re
from decimal import Decimal
from operator import attrgetter
from typing import NamedTuple

from tests.support.books import Books


class Line(NamedTuple):
    sequence: int
    doc_number: str | None
    account_id: int | None
    amount: Decimal | None


class ExpectedOutcome(NamedTuple):
    status: str
    doc_number: str | None
    line_count: int
    closed_after: bool | None


class ReferenceBookkeeper:
    """Model one book, with year-closed flags in ``closed`` and the general ledger in ``lines``."""

    def __init__(self, books: Books, book_id: int):
        def get_book_rows(table: str) -> list:
            return books.find(table, book_id=book_id)

        self.staged = get_book_rows("staged_lines")
        self.settings = {row.name: row for row in get_book_rows("settings")}
        self.years = {row.year_id: row for row in get_book_rows("years")}
        self.years_with_periods = {row.year_id for row in get_book_rows("periods")}
        self.items = {(row.side, row.item_id): row for row in get_book_rows("items")}
        self.applications = get_book_rows("applications")
        self.receipts = get_book_rows("receipts")
        self.closed = {year_id: year.is_closed for year_id, year in self.years.items()}
        self.lines = [
            Line(*attrgetter(*Line._fields)(row)) for row in get_book_rows("gl_lines")
        ]

    def close(self, year_id: int) -> ExpectedOutcome:
        if year_id not in self.years:
            return ExpectedOutcome("UNKNOWN_YEAR", None, 0, None)
        year = self.years[year_id]
        if self.closed[year_id]:
            return self._finish(year, "ALREADY_CLOSED", closed=True)
        if not self._is_eligible(year):
            return self._finish(year, "NOT_ELIGIBLE", closed=True)
        if self._is_blocked():
            return self._finish(year, "BLOCKED", closed=False)
        entry = self._entry(year)
        if not entry:
            return self._finish(year, "NO_ADJUSTMENT", closed=True)
        if year_id not in self.years_with_periods:
            return self._finish(year, "PERIOD_ERROR", closed=False)
        if any(account in (None, -1) for account, _ in entry):
            return self._finish(year, "ACCOUNT_ERROR", closed=False)
        return self._finish(year, "CREATED", True, self._next_number(year), entry)

    def reopen(self, year_id: int) -> ExpectedOutcome:
        if year_id not in self.years:
            return ExpectedOutcome("UNKNOWN_YEAR", None, 0, None)
        year = self.years[year_id]
        if not self.closed[year_id]:
            return self._finish(year, "ALREADY_OPEN", closed=False)
        if not self._is_eligible(year):
            return self._finish(year, "NOT_ELIGIBLE", closed=False)
        prefix = f"CSHACC-{year.end_date.year}"
        suffixes = [
            number[-3:] for number in self._numbers() if number.startswith(prefix)
        ]
        number = f"{prefix}-{max(suffixes, default='')}"
        sequences = {line.sequence for line in self.lines if line.doc_number == number}
        if len(sequences) != 1:
            return self._finish(year, "NOTHING_TO_REVERSE", closed=False)
        if year_id not in self.years_with_periods:
            return self._finish(year, "PERIOD_ERROR", closed=True)
        series = [line for line in self.lines if line.sequence in sequences]
        reversal = [(line.account_id, line.amount and -line.amount) for line in series]
        return self._finish(year, "REVERSED", False, number, reversal)

    def _finish(
        self, year, status: str, closed: bool, number=None, postings=()
    ) -> ExpectedOutcome:
        if closed != bool(self.closed[year.year_id]):
            self.closed[year.year_id] = closed
        sequence = (
            max((line.sequence for line in self.lines + self.staged), default=0) + 1
        )
        self.lines += [
            Line(sequence, number, account, amount) for account, amount in postings
        ]
        return ExpectedOutcome(status, number, len(postings), closed)

    def _setting(self, name: str, column: str = "number"):
        return getattr(self.settings.get(name), column, None)

    def _is_eligible(self, year) -> bool:
        first_year = self.years.get(self._setting("cashAccFirstYearPeriodId"))
        enabled = self._setting("isCashAccEnabled", "flag")
        return bool(enabled and first_year and year.start_date >= first_year.start_date)

    def _is_blocked(self) -> bool:
        receipt_keys = {
            (
                r.party_id,
                r.dist_date,
                r.amount,
                f"Unapplied from {r.funds_type}-{r.doc_number}",
            )
            for r in self.receipts
            if r.is_void is False
            and None
            not in (r.party_id, r.dist_date, r.amount, r.funds_type, r.doc_number)
        }
        return any(
            (item.party_id, item.dist_date, item.amount, item.notes) in receipt_keys
            for item in self.items.values()
            if item.side == "AR" and item.doc_type == "C" and item.is_open
        )

    def _entry(self, year) -> list[tuple]:
        entry = []
        for side, offset_prefix, sign in (("AR", "rev", 1), ("AP", "exp", -1)):
            contra_account = self._setting(f"{side.lower()}CashAdjAccntId")
            offset_account = self._setting(f"{offset_prefix}CashAdjAccntId")
            for amount in (self._unpaid(year, side), -self._settled(year, side)):
                if amount:
                    entry += [
                        (contra_account, sign * amount),
                        (offset_account, -sign * amount),
                    ]
        return entry

    def _unpaid(self, year, side: str) -> Decimal:
        signs = {"I" if side == "AR" else "V": 1, "D": 1, "C": -1}
        return sum(
            signs.get(item.doc_type, 0) * (item.amount - item.paid)
            for item in self.items.values()
            if item.side == side
            and item.is_open
            and _year_contains(year, item.dist_date)
            if None not in (item.amount, item.paid)
        )

    def _settled(self, year, side: str) -> Decimal:
        total = Decimal(0)
        for application in self.applications:
            day = application.dist_date if side == "AR" else application.post_date
            if (
                application.side != side
                or application.is_reversed is not False
                or not _year_contains(year, day)
            ):
                continue
            target = self.items.get((side, application.target_item_id))
            if not (target and target.dist_date and target.dist_date < year.start_date):
                continue
            source = self.items.get((side, application.source_item_id))
            eligible_doc_types = {"K", "R"} if side == "AR" else {"K"}
            if source and source.item_id > 0 and _year_contains(year, source.dist_date):
                eligible_doc_types.add("C")
            if application.source_doc_type in eligible_doc_types:
                total += application.target_paid or 0
        return total

    def _numbers(self) -> list[str]:
        return [line.doc_number for line in self.lines if line.doc_number]

    def _next_number(self, year) -> str:
        prefix = f"CSHACC-{year.end_date.year}"
        used_numbers = [
            number
            for number in self._numbers()
            if re.match(prefix, number, re.I | re.A)
        ]
        suffix = max(used_numbers, default="").rpartition("-")[2]
        last_counter = int(suffix) if suffix.isascii() and suffix.isdigit() else 0
        return f"{prefix}-{(last_counter + 1) % 1000:03d}"


def _year_contains(year, day) -> bool:
    return day is not None and year.start_date <= day <= year.end_date
