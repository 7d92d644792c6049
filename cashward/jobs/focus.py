"""Prune a large ledger to the rows needed for the target years, using predicate pushdown.

A typical close covers either the latest year of every book or any year of a few books. Neither
case should scan and shuffle the full history of all books.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashward.functions.documents import APPLIED_DATE
from cashward.ledger import BOOK_KEY, YEAR_KEY, Ledger
from cashward.plans.sizing import is_small

# A longer list of ids would bloat every query plan and do little for file skipping.
_MAX_FILTER_BOOKS = 1000


def prune_ledger(ledger: Ledger, targets: DataFrame | None) -> Ledger:
    """Return a ledger with all rows relevant to the target years, pruning others where possible."""
    if targets is None or is_small(ledger.gl_lines):
        return ledger
    return _prune_by_dates(_prune_by_books(ledger, targets), targets)


def _prune_by_books(ledger: Ledger, targets: DataFrame) -> Ledger:
    """Prune to the target books by partition, and also by id if there are few enough.

    This is safe because books are independent of each other.
    """
    pruned_ledger = ledger.near(targets)
    books = targets.select(*BOOK_KEY).distinct().take(_MAX_FILTER_BOOKS + 1)
    if len(books) > _MAX_FILTER_BOOKS:
        return pruned_ledger
    return pruned_ledger.for_books(row.book_id for row in books)


def _prune_by_dates(ledger: Ledger, targets: DataFrame) -> Ledger:
    """Filter applications to the date range of the target years.

    Items are not filtered because an item of any age may be settled in a target year.
    """

    def load_table(source_ledger: Ledger, name: str) -> DataFrame:
        if name != "applications":
            return source_ledger.table(name)
        years = source_ledger.years.join(targets.select(*YEAR_KEY).distinct(), YEAR_KEY)
        bounds = years.selectExpr(
            "unix_date(min(start_date))", "unix_date(max(end_date))"
        ).first()
        min_date, max_date = (F.date_from_unix_date(F.lit(day)) for day in bounds)
        return source_ledger.applications.filter(
            F.expr(APPLIED_DATE).between(min_date, max_date)
        )

    return ledger.derived(load_table)
