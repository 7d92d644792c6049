"""Refresh a loaded ledger from a newer or corrected export."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cashward.functions.digests import row_hashes
from cashward.functions.expressions import first_matching_label, named_columns
from cashward.functions.money import cast_money, total
from cashward.jobs.loading import (
    CONTROL_TOTAL_TABLES,
    control_totals,
    map_tables_concurrently,
)
from cashward.ledger import BOOK_KEY, SERIES_KEY, YEAR_KEY, Ledger
from cashward.operators.components import (
    COMPONENT_KEY,
    COMPONENTS,
    compute_open_balances,
    prior_year_settled,
)
from cashward.operators.fiscal import get_cash_basis_years
from cashward.plans.frames import create_empty_frame, union_by_name
from cashward.plans.scratch import materialize, scratch_scope
from cashward.sources import blocks
from cashward.sources.loaded import LoadedLedger, LoadedTable
from cashward.sources.placement import needs_bucketing
from cashward.sources.run_table import validate_run_id
from cashward.sources.runs import RunLog
from cashward.sources.schemas import (
    TABLES,
    export_name_expr,
    get_key_columns,
    deduplicate,
)
from cashward.sources.store import LedgerStore

_logger = logging.getLogger(__name__)

_ENTRY_OUTCOME_COLUMNS = dict.fromkeys(SERIES_KEY, "BIGINT") | {
    "doc_number": "STRING",
    "fate": "STRING",
    "new_sequence": "BIGINT",
    "is_contested": "BOOLEAN",
}
_BOOK_TABLE_KEY = [*BOOK_KEY, "table_name"]


@dataclass(frozen=True)
class RefreshResult:
    """The result of a refresh, read back from the ledger directory.

    ``changes`` maps each table to its changed rows, with the change type in ``change``.
    ``before`` and ``after`` are the directory's store before and after the refresh.
    """

    changes: Mapping[str, DataFrame]
    before: LedgerStore
    after: LedgerStore

    @property
    def ledger(self) -> Ledger:
        """The refreshed ledger, including the entries and flags that jobs stored with it."""
        return self.after.ledger()

    @property
    def entries(self) -> DataFrame:
        """The outcome (``fate``) and ``new_sequence`` of each series stored before the refresh."""
        outcomes_df = self.after.revision().fates()
        return (
            create_empty_frame(self.after.spark, _ENTRY_OUTCOME_COLUMNS)
            if outcomes_df is None
            else outcomes_df.select(*_ENTRY_OUTCOME_COLUMNS)
        )

    @property
    def summary(self) -> DataFrame:
        """Row counts by change type and the new control totals, per book and exported table."""
        change_dfs = (
            self.changes[name].selectExpr(
                *BOOK_KEY, f"{export_name_expr(name)} AS table_name", "change"
            )
            for name in CONTROL_TOTAL_TABLES
        )
        count_exprs = {
            change_type: f"count_if(change = '{change_type}')"
            for change_type in ("inserted", "updated")
        }
        counts_df = (
            union_by_name(*change_dfs)
            .groupBy(*_BOOK_TABLE_KEY)
            .agg(*named_columns(**count_exprs))
        )
        return (
            control_totals(self.after.base)
            .join(counts_df, _BOOK_TABLE_KEY, "left")
            .fillna(0, list(count_exprs))
            .selectExpr(
                *_BOOK_TABLE_KEY,
                *count_exprs,
                "row_count - inserted - updated AS unchanged",
                "row_count",
                "amount_total",
            )
        )


def refresh_loaded(newer: Ledger, ledger_dir: str, run_id: str) -> RefreshResult:
    """Sync every table loaded into ``ledger_dir`` with the ``newer`` export.

    All tables are committed atomically when the run finishes. Until then, readers see the old
    tables and no job can start in the directory, so an interrupted refresh must be resubmitted or
    abandoned. Entries and flags that jobs stored there are carried over. Those of a store in
    another directory are carried over the next time that store is used.
    """
    validate_run_id(run_id)
    spark = newer.spark
    run_name = f"refresh.{run_id}"
    run_log = RunLog(newer.spark, ledger_dir.rstrip("/"))
    table_names = list(filter(LoadedLedger(spark, ledger_dir).has, TABLES))
    if not table_names:
        raise ValueError(f"No ledger was loaded into {ledger_dir}.")
    # Entries must not collide with staged sequences, even if the first export had none.
    if (
        "gl_lines" in table_names
        and "staged_lines" not in table_names
        and newer.has("staged_lines")
    ):
        table_names.append("staged_lines")
    tables = {name: newer.table(name) for name in table_names}
    with scratch_scope():
        digests_df = materialize(blocks.compute_block_digests(tables, as_loaded=True))
        fingerprints = blocks.fingerprints_from_digests(digests_df, table_names)
        run_log.start(run_name, None, fingerprints)
        if not run_log.ending(run_name):
            loaded_ledger = LoadedLedger(spark, ledger_dir)
            _merge_tables(loaded_ledger, tables, digests_df, fingerprints, run_name)
            loaded_ledger.enlist(run_name)
            run_log.finish(run_name)

    current_ledger = LoadedLedger(spark, ledger_dir)
    LedgerStore(current_ledger, ledger_dir).revision().carry_over()
    revision = current_ledger.refreshes.index(run_name)
    before = current_ledger.at(revision)
    after = current_ledger.at(revision + 1)
    changes = {name: after.changes_since(revision, name) for name in table_names}
    result = RefreshResult(
        changes, LedgerStore(before, ledger_dir), LedgerStore(after, ledger_dir)
    )
    counts_df = result.entries.selectExpr(
        "count_if(fate = 'MOVED')", "count_if(is_contested)"
    )
    moved_count, conflict_count = counts_df.first()
    if moved_count:
        _logger.info(
            "%d stored entries moved to sequences that the export does not use.",
            moved_count,
        )
    if conflict_count:
        _logger.warning(
            "%d stored entries share their number with another series.", conflict_count
        )
    return result


def apply_correction(
    corrected_export: Ledger, ledger_dir: str, run_id: str
) -> DataFrame:
    """Merge a corrected export, then store and return its effect on the cash-basis amounts.

    Returns one row per component of each year that is on a cash basis before or after the merge.
    """
    result = refresh_loaded(corrected_export, ledger_dir, run_id)

    def compute_amounts(store: LedgerStore, amount_column: str) -> DataFrame:
        ledger = store.ledger()
        years_df = get_cash_basis_years(ledger)
        return union_by_name(
            years_df.selectExpr(*YEAR_KEY, f"explode(array{COMPONENTS}) AS component"),
            compute_open_balances(ledger.items, years_df),
            prior_year_settled(ledger.applications, ledger.items, years_df),
        ).withColumnRenamed("amount", amount_column)

    def compare_amounts() -> DataFrame:
        return (
            union_by_name(
                compute_amounts(result.before, "before"),
                compute_amounts(result.after, "after"),
            )
            .groupBy(*COMPONENT_KEY)
            .agg(
                *named_columns(
                    amount_before=total("before"), amount_after=total("after")
                )
            )
            .selectExpr(
                "*", f"{cast_money('amount_after - amount_before')} AS difference"
            )
        )

    return result.after.table("reports/corrections").append_once(
        run_id, compare_amounts
    )


def differences(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Return the inserted and updated rows of ``new``, and the keys deleted from ``old``.

    Only the keys and row hashes of ``old`` are shuffled.
    """

    def row_hash_expr(rows: DataFrame) -> str:
        return f"struct({', '.join(row_hashes(rows.select(*new.columns)))})"

    change_expr = first_matching_label(
        {"inserted": "before IS NULL", "deleted": "is_offered IS NULL"}, "updated"
    )
    return (
        new.selectExpr("*", "true AS is_offered")
        .join(old.selectExpr(*key, f"{row_hash_expr(old)} AS before"), key, "full")
        .filter(f"is_offered IS NULL OR NOT {row_hash_expr(new)} <=> before")
        .selectExpr(*new.columns, f"{change_expr} AS change")
    )


def _merge_tables(
    loaded_ledger: LoadedLedger,
    tables: Mapping[str, DataFrame],
    digests_df: DataFrame,
    fingerprints: Mapping[str, str],
    run: str,
) -> None:
    """Merge ``tables``, comparing rows only in the blocks whose digests changed.

    ``digests_df`` and ``fingerprints`` describe the incoming tables. A stored table that was
    written with the same fingerprints is not read at all.
    """
    stored_fingerprints = {
        name: loaded_ledger.noted_fingerprints(name, df.columns)
        for name, df in tables.items()
    }
    unchanged_tables = [
        name
        for name in tables
        if stored_fingerprints[name]
        and stored_fingerprints[name].items() <= fingerprints.items()
    ]
    tables_to_read = [
        name
        for name in tables
        if name not in unchanged_tables and loaded_ledger.has(name)
    ]
    stored_dfs = {
        name: (
            loaded_ledger.table(name).select(*df.columns)
            if name in tables_to_read
            else df.filter("false")
        )
        for name, df in tables.items()
    }
    candidate_digests_df = digests_df.filter(
        ~digests_df.table_name.isin(unchanged_tables)
    )
    changed_blocks_df = materialize(
        blocks.find_changed_blocks(
            blocks.compute_block_digests(stored_dfs), candidate_digests_df
        )
    )
    changed_tables = {
        row.table_name
        for row in changed_blocks_df.select("table_name").distinct().collect()
    }

    def diff_table(name: str, rows: DataFrame) -> DataFrame:
        if name not in changed_tables:
            return rows.filter("false").selectExpr("*", "string(NULL) AS change")
        table_blocks_df = changed_blocks_df.filter(changed_blocks_df.table_name == name)
        old_df, new_df = blocks.prune_to_blocks(
            name, table_blocks_df, stored_dfs[name], rows
        )
        return differences(old_df, new_df, get_key_columns(name))

    def merge_table(name: str) -> None:
        table = loaded_ledger.stored(name)
        source_df = tables[name]
        if not loaded_ledger.has(name) or (
            name in changed_tables and needs_bucketing(name, source_df)
        ):
            # The table is written in full regardless of what changed, so diff the new copy, which
            # is cheaper: it is deduplicated, and its buckets join the old ones without a shuffle.
            table.write(run, source_df)
            table.changes.append_once(run, lambda: diff_table(name, table.read([run])))
        else:
            deduplicated_df = deduplicate(name, source_df)
            changes_df = table.changes.append_once(
                run, lambda: diff_table(name, deduplicated_df)
            )
            if name in changed_tables:
                _write_table_changes(table, source_df, changes_df, run)

    map_tables_concurrently(loaded_ledger.spark, merge_table, list(tables))


def _write_table_changes(
    table: LoadedTable, rows: DataFrame, changes_df: DataFrame, run: str
) -> None:
    """Append the inserted rows, or rewrite the table if any rows were updated or deleted."""
    change_types = {
        row.change for row in changes_df.select("change").distinct().collect()
    }
    if change_types - {"inserted"}:
        table.write(run, rows)
    elif change_types:
        table.write(run, rows, added=changes_df.select(*rows.columns))
