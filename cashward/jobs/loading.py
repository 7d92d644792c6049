"""Load exports into typed Parquet tables, with control totals and tracking of rejected records."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cashward.functions.expressions import named_columns
from cashward.functions.money import total
from cashward.ledger import BOOK_KEY, Ledger
from cashward.plans.frames import union_by_name
from cashward.sources.claims import ChangedInputError, claim_folder_for_tables
from cashward.sources.exports import export_path
from cashward.sources.fingerprints import content_fingerprints, listing_fingerprint
from cashward.sources.loaded import INITIAL_LOAD, LoadedLedger, open_loaded
from cashward.sources.placement import DATE_COLUMNS
from cashward.sources.run_table import RunTable
from cashward.sources.schemas import TABLES, export_name_expr, get_layouts
from cashward.sources.text import FAULT_COLUMNS, parse_text

_logger = logging.getLogger(__name__)

# Tables required by the adjust and close jobs.
CLOSING_TABLES = (
    "settings",
    "years",
    "periods",
    "items",
    "applications",
    "receipts",
    "gl_lines",
)

# The amount column summed for each table's control total.
_CONTROL_TOTAL_COLUMNS = {
    "items": "amount",
    "applications": "target_paid",
    "receipts": "amount",
    "gl_lines": "amount",
}
CONTROL_TOTAL_TABLES = tuple(_CONTROL_TOTAL_COLUMNS)

Result = TypeVar("Result")


@dataclass(frozen=True)
class TextImportResult:
    """The valid rows of a text export, and its malformed records with source file and reason."""

    rows: DataFrame
    rejects: DataFrame


def load_ledger(
    ledger: Ledger, folder: str, tables: Sequence[str] | None = None
) -> Ledger:
    """Write a ledger's tables to ``folder``, laid out for downstream jobs, and open the result.

    By default, load the tables required for closing plus any others present in the export.
    Duplicate rows are removed; nothing else is dropped or repaired.

    Each folder is loaded from a single export. Reloading the same rows, even from different files,
    only resumes an interrupted load. If any value differs, ``ChangedInputError`` lists the changed
    tables and nothing is written; use ``refresh_loaded`` to ingest a newer or corrected export.
    """
    spark = ledger.spark
    loaded = LoadedLedger(ledger.spark, folder, refreshes=[])
    tables = tables or [
        name for name in TABLES if name in CLOSING_TABLES or ledger.has(name)
    ]
    # Opening a table validates its schema, so an invalid export fails before anything is written.
    source_dfs = {name: ledger.table(name) for name in tables}
    loaded_tables = list(filter(loaded.has, tables))
    recorded_fingerprints = {
        name: loaded.noted_fingerprints(name, source_dfs[name].columns)
        for name in loaded_tables
    }
    stored_fingerprints = content_fingerprints(
        {
            name: loaded.table(name)
            for name in loaded_tables
            if not recorded_fingerprints[name]
        }
    )
    for fingerprints in recorded_fingerprints.values():
        stored_fingerprints |= fingerprints
    source_fingerprints = content_fingerprints(
        {name: source_dfs[name] for name in loaded_tables}, as_loaded=True
    )
    if changed_tables := [
        name
        for name in stored_fingerprints
        if stored_fingerprints[name] != source_fingerprints[name]
    ]:
        raise ChangedInputError(
            folder, changed_tables, "refresh it, or use a new folder"
        )
    loaded.identify()
    map_tables_concurrently(
        spark,
        lambda name: loaded.stored(name).write(INITIAL_LOAD, source_dfs[name]),
        tables,
    )
    return open_loaded(spark, folder)


def map_tables_concurrently(
    spark: SparkSession, func: Callable[[str], Result], tables: Sequence[str]
) -> dict[str, Result]:
    """Apply ``func`` to the tables concurrently, so small tables use cores large ones leave idle."""
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(func), name)
            for name in tables
        }
    return {name: future.result() for name, future in futures.items()}


def control_totals(ledger: Ledger) -> DataFrame:
    """Compute row counts, totals and date ranges per book and exported table to reconcile a load."""
    table_dfs = (
        ledger.table(name).selectExpr(
            *BOOK_KEY,
            f"{export_name_expr(name)} AS table_name",
            f"{amount_col} AS amount",
            f"{DATE_COLUMNS[name]} AS day",
        )
        for name, amount_col in _CONTROL_TOTAL_COLUMNS.items()
    )
    return (
        union_by_name(*table_dfs)
        .groupBy(*BOOK_KEY, "table_name")
        .agg(
            *named_columns(
                row_count="count(*)",
                amount_total=total("amount"),
                first_date="min(day)",
                last_date="max(day)",
                undated_rows="count_if(day IS NULL)",
            )
        )
    )


def import_text(
    spark: SparkSession, folder: str, table: str, file_format: str, output: str
) -> TextImportResult:
    """Parse a ledger table's CSV or JSON exports once and write them as Parquet under ``output``.

    Records that do not match their declared schema are quarantined and counted in a warning,
    instead of becoming null rows or failing the import. Corrected files require a new ``output``;
    reusing the old one raises an error rather than returning stale rows.
    """
    layouts = get_layouts(table)
    paths = [export_path(folder, layout, file_format) for layout in layouts]
    layout_dfs = (
        layout.to_ledger(parse_text(spark, path, layout, file_format), *FAULT_COLUMNS)
        for layout, path in zip(layouts, paths)
    )
    parsed = union_by_name(*layout_dfs)
    claim_folder_for_tables(
        spark, f"{output}/imports", {table: listing_fingerprint(parsed)}
    )
    records = RunTable(spark, f"{output}/imports/{table}").append_once(
        "import", lambda: parsed
    )
    rejects = records.filter("fault IS NOT NULL").select(*FAULT_COLUMNS)
    if reject_count := rejects.count():
        _logger.warning(
            "%d records of %s in %s do not fit their layout.",
            reject_count,
            table,
            folder,
        )
    return TextImportResult(
        records.filter("fault IS NULL").drop(*FAULT_COLUMNS), rejects
    )
