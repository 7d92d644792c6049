"""A view of a store's tables as of one revision of its loaded ledger.

After a refresh, a run named ``carry.<revision>.<attempt>`` writes the rows of each table that still
apply to ``carried/``, following the rules in ``cashward.operators.carryover``. Each part is named
after the last table version it covers, so readers know which version to resume from.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial
from itertools import count
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from cashward.ledger import SETTING_KEY, YEAR_KEY
from cashward.operators import carryover
from cashward.plans.frames import union_by_name
from cashward.plans.scratch import materialize, scratch_scope
from cashward.sources.claims import ReuseError
from cashward.sources.run_table import (
    STEP_SEPARATOR,
    Part,
    RunTable,
    get_latest_records,
)
from cashward.sources.runs import ABANDONED, RunLog

if TYPE_CHECKING:
    from cashward.sources.loaded import LoadedLedger

_CARRYOVER_JOB = "carry"
_SERIES_TABLES = ("gl_lines", "note_pages", "oversized_notes", "sent_series")
_KEYED_TABLES = {
    "year_flags": YEAR_KEY,
    "sent_flags": YEAR_KEY,
    "settings": SETTING_KEY,
}

OutcomesProvider = Callable[[], DataFrame]


class StoreRevision:
    """A store's runs and tables as of the revision of ``ledger``."""

    def __init__(
        self,
        ledger: LoadedLedger,
        run_log: RunLog,
        get_table: Callable[[str], RunTable],
    ):
        self._loaded = ledger
        self._runs = run_log
        self._table = get_table
        carryovers = sorted(
            (int(run.split(".")[1]), run) for run in run_log.finished(_CARRYOVER_JOB)
        )
        past_carryovers = [entry for entry in carryovers if entry[0] <= ledger.revision]
        self._carried_to, self._last_carry = (
            past_carryovers[-1] if past_carryovers else (0, None)
        )
        self._next_carry = next(
            (run for revision, run in carryovers if revision > ledger.revision), None
        )
        self._is_behind = self._carried_to < ledger.revision

    def standing(self, table_name: str) -> DataFrame | None:
        """Return a table's effective rows, recomputed on read until a job persists the carryover."""
        if not self._is_behind or self._held(table_name) is None:
            return self._held(table_name)
        return _with_base_version(
            self._carried(table_name, lambda: materialize(self._judge()))
        )

    def fates(self) -> DataFrame | None:
        """Return each stored series' disposition at this revision, or None if none is recorded."""
        table = self._table(f"decisions/{_CARRYOVER_JOB}")
        part = None if self._is_behind else _find_run_part(table, self._last_carry)
        return part and table.read([part])

    def prepare_for(self, run_name: str) -> None:
        """Ensure that an unfinished run numbers its entries based on the latest export."""
        if self._next_carry:
            raise ReuseError(
                f"{self._loaded.folder} was refreshed since; open it again."
            )
        if self._is_behind and run_name in self._runs.unfinished():
            raise ReuseError(
                f"The ledger was refreshed after run {run_name} stopped; abandon it."
            )
        self.carry_over()

    def carry_over(self) -> None:
        """Persist the rows that still apply at this revision. Does nothing if already done."""
        if not self._is_behind:
            return
        attempt_names = (
            f"{_CARRYOVER_JOB}.{self._loaded.revision}.{attempt}" for attempt in count()
        )
        run_name = next(
            name for name in attempt_names if self._runs.ending(name) != ABANDONED
        )
        self._runs.start(run_name, None)
        get_dispositions = cache(
            lambda: self._table(f"decisions/{_CARRYOVER_JOB}").append_once(
                run_name, self._judge
            )
        )
        with scratch_scope():
            for table_name in (*_SERIES_TABLES, *_KEYED_TABLES):
                if self._held(table_name) is not None:
                    part_name = f"{run_name}{STEP_SEPARATOR}{self._table(table_name).last_version()}"
                    build_df = partial(self._carried, table_name, get_dispositions)
                    self._table(f"carried/{table_name}").append_once(
                        part_name, build_df
                    )
        self._runs.finish(run_name)

    def _held(self, table_name: str) -> DataFrame | None:
        """Return a table's last carryover plus the rows appended before the next carryover."""
        table = self._table(table_name)
        carryover_table = self._table(f"carried/{table_name}")
        start_part, end_part = (
            _find_run_part(carryover_table, run)
            for run in (self._last_carry, self._next_carry)
        )
        if not start_part and not self._next_carry:
            return table.read()
        parts = table.parts(since=_get_carryover_step(start_part) + 1)
        max_version = (
            _get_carryover_step(end_part) if self._next_carry else table.last_version()
        )
        appended_df = table.read(
            [part for part in parts if part.version <= max_version]
        )
        if not start_part:
            return appended_df
        carryover_df = _with_base_version(
            carryover_table.read([start_part]).drop("version")
        )
        return (
            carryover_df
            if appended_df is None
            else union_by_name(carryover_df, appended_df)
        )

    def _judge(self) -> DataFrame:
        changes_df = self._loaded.changes_since(self._carried_to, "gl_lines")
        upserts_df = changes_df.filter("change != 'deleted'")
        return carryover.resolve_series_dispositions(
            self._held("gl_lines"), self._loaded, upserts_df
        )

    def _carried(
        self, table_name: str, get_dispositions: OutcomesProvider
    ) -> DataFrame:
        """Return the rows of a table that still apply after the ledger refresh."""
        if table_name in _KEYED_TABLES:
            return self._carried_values(table_name)
        df = self._held(table_name).drop("version")
        if self._held("gl_lines") is None:
            return df
        match table_name:
            case "gl_lines":
                return carryover.carry_over_lines(df, get_dispositions())
            case "note_pages":
                return carryover.carry_over_pages(
                    df, get_dispositions(), self._held("oversized_notes")
                )
            case "oversized_notes":
                return carryover.remap_sequences(
                    df, get_dispositions(), "component"
                ).drop("fate")
            case _:
                sent_df = carryover.remap_sequences(df, get_dispositions(), "sequence")
                return sent_df.filter("fate != 'EXPORTED'").drop("fate")

    def _carried_values(self, table_name: str) -> DataFrame | None:
        if (df := self._held(table_name)) is None:
            return None
        latest_df = get_latest_records(df, _KEYED_TABLES[table_name]).drop("version")
        match table_name:
            case "settings":
                return carryover.find_missing_settings(latest_df, self._loaded.settings)
            case "sent_flags":
                return carryover.find_mismatched_flags(latest_df, self._loaded.years)
            case _:
                pending_flags_df = self._carried_values("sent_flags")
                return carryover.carry_over_flags(
                    latest_df, self._loaded.years, pending_flags_df
                )


def _find_run_part(table: RunTable, run_name: str | None) -> Part | None:
    return (
        next((part for part in table.parts() if part.run == run_name), None)
        if run_name
        else None
    )


def _get_carryover_step(part: Part | None) -> int:
    return int(part.step) if part else 0


def _with_base_version(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "0L AS version")
