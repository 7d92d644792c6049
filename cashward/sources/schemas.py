"""The declared layout of every exported table, and the library's name for each column."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

ID = LongType()
TEXT = StringType()
DATE = DateType()
FLAG = BooleanType()
MONEY = DecimalType(18, 2)
TIME = TimestampNTZType()

# Found types that lose nothing when read as declared. Ids in the names of partition folders look
# like 32-bit integers, and writers disagree on whether to mark a timestamp as UTC.
_COMPATIBLE_TYPES = {IntegerType(): ID, TimestampType(): TIME}


class SchemaError(ValueError):
    """An exported table is missing, lacks a column or stores one in another type."""


class MissingTableError(SchemaError):
    """The table is not there at all."""


@dataclass(frozen=True)
class Layout:
    """One exported table and the ledger table that it feeds.

    ``columns`` holds (exported name, ledger name, type). The first ``key_size`` of them identify
    a row. ``side`` tells receivables from payables where two exports feed one ledger table.
    """

    name: str
    table: str
    columns: tuple[tuple[str, str, DataType], ...]
    side: str | None = None
    key_size: int = 2

    @property
    def schema(self) -> StructType:
        """The export's columns under their exported names."""
        return StructType(
            [StructField(exported, kind) for exported, _, kind in self.columns]
        )

    @property
    def sql_types(self) -> dict[str, str]:
        """The SQL type of each column, by exported name."""
        return {exported: kind.simpleString() for exported, _, kind in self.columns}

    def check(self, found: StructType) -> None:
        """Name every declared column that ``found`` lacks or mistypes. Extra columns are fine."""
        types = {
            f.name.lower(): _COMPATIBLE_TYPES.get(f.dataType, f.dataType) for f in found
        }
        faults = []
        for exported, _, kind in self.columns:
            if exported not in types:
                faults.append(f"column {exported} is missing")
            elif types[exported] != kind:
                stored = types[exported].simpleString()
                wanted = kind.simpleString()
                faults.append(f"column {exported} is {stored}, not {wanted}")
        if faults:
            raise SchemaError(f"Table {self.name}: {'; '.join(faults)}.")

    def to_ledger(self, export: DataFrame, *kept: str) -> DataFrame:
        """Give an export's columns their ledger names, and drop all others but ``kept``."""
        columns = [f"{exported} AS {name}" for exported, name, _ in self.columns]
        if self.side:
            columns.insert(1, f"'{self.side}' AS side")
        return export.selectExpr(*columns, *kept)

    def to_export(self, rows: DataFrame) -> DataFrame:
        """Give ledger rows the column names of this export, and drop all other columns."""
        return rows.selectExpr(
            *(f"{name} AS {exported}" for exported, name, _ in self.columns)
        )


_BOOK_ID_COLUMN = ("book_id", "book_id", ID)


def _items(name: str, side: str, party: str) -> Layout:
    columns = (
        _BOOK_ID_COLUMN,
        (f"{name}_id", "item_id", ID),
        (f"{name}_{party}_id", "party_id", ID),
        (f"{name}_doctype", "doc_type", TEXT),
        (f"{name}_docnumber", "doc_number", TEXT),
        (f"{name}_docdate", "doc_date", DATE),
        (f"{name}_distdate", "dist_date", DATE),
        (f"{name}_amount", "amount", MONEY),
        (f"{name}_paid", "paid", MONEY),
        (f"{name}_open", "is_open", FLAG),
        (f"{name}_notes", "notes", TEXT),
    )
    return Layout(name, "items", columns, side)


def _applications(name: str, side: str, items: str, has_dist_date: bool) -> Layout:
    dist_date = [(f"{name}_distdate", "dist_date", DATE)] if has_dist_date else []
    columns = (
        _BOOK_ID_COLUMN,
        (f"{name}_id", "application_id", ID),
        (f"{name}_source_{items}_id", "source_item_id", ID),
        (f"{name}_source_doctype", "source_doc_type", TEXT),
        (f"{name}_source_docnumber", "source_doc_number", TEXT),
        (f"{name}_target_{items}_id", "target_item_id", ID),
        (f"{name}_target_doctype", "target_doc_type", TEXT),
        (f"{name}_target_docnumber", "target_doc_number", TEXT),
        (f"{name}_target_paid", "target_paid", MONEY),
        *dist_date,
        (f"{name}_postdate", "post_date", DATE),
        (f"{name}_reversed", "is_reversed", FLAG),
    )
    return Layout(name, "applications", columns, side)


def _build_line_layout(
    name: str, table: str, date_column: str, *more: tuple[str, str, DataType]
) -> Layout:
    columns = (
        _BOOK_ID_COLUMN,
        (f"{name}_id", "line_id", ID),
        (f"{name}_sequence", "sequence", ID),
        (f"{name}_source", "source", TEXT),
        (f"{name}_doctype", "doc_type", TEXT),
        (f"{name}_docnumber", "doc_number", TEXT),
        (f"{name}_accnt_id", "account_id", ID),
        (f"{name}_amount", "amount", MONEY),
        (f"{name}_{date_column}", "dist_date", DATE),
        (f"{name}_notes", "notes", TEXT),
        *more,
    )
    return Layout(name, table, columns)


_ACCOUNT_COLUMNS = (
    ("accnt_id", "account_id", ID),
    ("accnt_number", "account_number", TEXT),
    ("accnt_descrip", "account_name", TEXT),
    ("accnt_type", "account_type", TEXT),
    ("accnt_role", "account_role", TEXT),
)
_SETTING_COLUMNS = (
    _BOOK_ID_COLUMN,
    ("metric_name", "name", TEXT),
    ("metric_value", "value", TEXT),
    ("metric_flag", "flag", FLAG),
    ("metric_number", "number", ID),
)
_YEAR_COLUMNS = (
    _BOOK_ID_COLUMN,
    ("yearperiod_id", "year_id", ID),
    ("yearperiod_start", "start_date", DATE),
    ("yearperiod_end", "end_date", DATE),
    ("yearperiod_closed", "is_closed", FLAG),
)
_PERIOD_COLUMNS = (
    _BOOK_ID_COLUMN,
    ("period_id", "period_id", ID),
    ("period_yearperiod_id", "year_id", ID),
    ("period_start", "start_date", DATE),
    ("period_end", "end_date", DATE),
    ("period_closed", "is_closed", FLAG),
)
_RECEIPT_COLUMNS = (
    _BOOK_ID_COLUMN,
    ("cashrcpt_id", "receipt_id", ID),
    ("cashrcpt_cust_id", "party_id", ID),
    ("cashrcpt_distdate", "dist_date", DATE),
    ("cashrcpt_fundstype", "funds_type", TEXT),
    ("cashrcpt_docnumber", "doc_number", TEXT),
    ("cashrcpt_amount", "amount", MONEY),
    ("cashrcpt_void", "is_void", FLAG),
)
_REQUEST_COLUMNS = (
    ("request_id", "request_id", ID),
    _BOOK_ID_COLUMN,
    ("request_yearperiod_id", "year_id", ID),
    ("request_action", "action", TEXT),
    ("request_time", "requested_at", TIME),
)

LAYOUTS = {
    layout.name: layout
    for layout in (
        Layout("accnt", "accounts", _ACCOUNT_COLUMNS, key_size=1),
        Layout("metric", "settings", _SETTING_COLUMNS),
        Layout("yearperiod", "years", _YEAR_COLUMNS),
        Layout("acctperiod", "periods", _PERIOD_COLUMNS),
        _items("aropen", "AR", party="cust"),
        _items("apopen", "AP", party="vend"),
        _applications("arapply", "AR", "aropen", has_dist_date=True),
        _applications("apapply", "AP", "apopen", has_dist_date=False),
        Layout("cashrcpt", "receipts", _RECEIPT_COLUMNS),
        _build_line_layout(
            "gltrans", "gl_lines", "date", ("gltrans_created", "created_at", TIME)
        ),
        _build_line_layout("glseries", "staged_lines", "distdate"),
        Layout("yearrequest", "requests", _REQUEST_COLUMNS),
    )
}

TABLES = tuple(dict.fromkeys(layout.table for layout in LAYOUTS.values()))


def get_layouts(table: str) -> list[Layout]:
    """The exports that feed a ledger table, receivables first."""
    if table not in TABLES:
        raise KeyError(
            f"There is no ledger table {table!r}; choose from {', '.join(TABLES)}."
        )
    return [layout for layout in LAYOUTS.values() if layout.table == table]


def get_key_columns(table: str) -> list[str]:
    """The columns that identify a row of a ledger table."""
    layout = get_layouts(table)[0]
    key = [name for _, name, _ in layout.columns[: layout.key_size]]
    return [*key, "side"] if layout.side else key


def may_have_duplicates(table: str) -> bool:
    """Whether a table is one of the three that are ever exported with identical rows."""
    return table in ("receipts", "staged_lines", "requests")


def deduplicate(table: str, rows: DataFrame) -> DataFrame:
    """Each row of a table once."""
    return rows.distinct() if may_have_duplicates(table) else rows


def export_name_expr(table: str) -> str:
    """SQL for the name of the export that a row of a ledger table came from."""
    first, *others = get_layouts(table)
    if not others:
        return f"'{first.name}'"
    return f"if(side = '{first.side}', '{first.name}', '{others[0].name}')"
