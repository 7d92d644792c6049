"""The collection of tables used by every operator and job."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from functools import cache, partial
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashward.sources.schemas import MissingTableError

if TYPE_CHECKING:
    from cashward.sources.loaded import LoadedLedger

# Ids are not unique across books, so every key starts with book_id.
BOOK_KEY = ["book_id"]
YEAR_KEY = ["book_id", "year_id"]
SERIES_KEY = ["book_id", "sequence"]
SIDE_KEY = ["book_id", "side"]
ITEM_KEY = ["book_id", "side", "item_id"]
SETTING_KEY = ["book_id", "name"]

# The as-of date used unless the caller provides one. It is fixed rather than read from
# the system clock so that reruns over the same export are deterministic.
DEFAULT_AS_OF = date(2025, 6, 30)


def _table(name: str, description: str) -> property:
    return property(lambda ledger: ledger.table(name), doc=description)


class Ledger:
    """Lazily opened accounting tables for any number of independent books.

    ``open_table`` maps a table name to a DataFrame with the schema declared in
    ``cashward.sources.schemas``. ``stores`` holds the output directories whose changes are
    included in the tables, and ``origin`` is the loaded ledger they derive from, if any.
    """

    accounts = _table("accounts", "The chart of accounts, shared by all books.")
    settings = _table("settings", "Each book's named settings.")
    years = _table("years", "Fiscal years, both ends included.")
    periods = _table("periods", "The months or quarters of the fiscal years.")
    items = _table("items", "Receivables and payables in their state at export.")
    applications = _table("applications", "Payments and credits applied to items.")
    receipts = _table("receipts", "Cash received. A row may be repeated.")
    gl_lines = _table("gl_lines", "Posted general ledger lines. Credits are positive.")
    staged_lines = _table(
        "staged_lines", "Lines waiting to be posted. A row may be repeated."
    )
    requests = _table(
        "requests", "Calls to close or reopen a year. A row may be repeated."
    )

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self.table = cache(open_table)
        self.stores: frozenset[str] = frozenset()
        self.origin: LoadedLedger | None = None

    def has(self, name: str) -> bool:
        """Return whether the table exists. A table that exists but is invalid still raises."""
        try:
            self.table(name)
        except MissingTableError:
            return False
        return True

    def derived(self, open_table: Callable[[Ledger, str], DataFrame]) -> Ledger:
        """Return a ledger whose tables are built by calling ``open_table(self, name)``."""
        return DerivedLedger(self, open_table)

    def replace(self, **tables: DataFrame) -> Ledger:
        """Return a copy of the ledger with the given tables replaced."""

        def open_with_overrides(ledger: Ledger, name: str) -> DataFrame:
            return tables[name] if name in tables else ledger.table(name)

        return self.derived(open_with_overrides)

    def for_books(self, book_ids: Iterable[int]) -> Ledger:
        """Filter the ledger to the given books, with predicate pushdown to the file scans."""
        book_filter = F.col("book_id").isin(list(book_ids))

        def open_filtered(ledger: Ledger, name: str) -> DataFrame:
            df = ledger.table(name)
            return df.filter(book_filter) if "book_id" in df.columns else df

        return self.derived(open_filtered)

    def near(self, books_df: DataFrame) -> Ledger:
        """Prune the ledger to any number of books, as far as the storage layout allows.

        The result has all rows of the books in ``books_df``, plus rows of other books that are
        co-located with them. The base implementation does no pruning.
        """
        return self


class DerivedLedger(Ledger):
    """A ledger computed from a parent ledger, as returned by ``Ledger.derived``."""

    def __init__(self, parent: Ledger, open_table: Callable[[Ledger, str], DataFrame]):
        super().__init__(parent.spark, partial(open_table, parent))
        self.stores = parent.stores
        self.origin = parent.origin
        self._parent = parent
        self._open_table = open_table

    def near(self, books_df: DataFrame) -> Ledger:
        pruned_parent = self._parent.near(books_df)
        if pruned_parent is self._parent:
            return self
        ledger = pruned_parent.derived(self._open_table)
        ledger.stores, ledger.origin = self.stores, self.origin
        return ledger
