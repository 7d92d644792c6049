"""The ledger store: a base export or loaded ledger, plus a directory of changes written by jobs.

The cost of posting an entry therefore scales with the entry, not with the general ledger::

    gl_lines/         lines appended to the general ledger
    note_pages/       the full audit text of lines posted with notes
    oversized_notes/  notes too long for a line, stored in full only in ``note_pages/``
    year_flags/       updates to closed flags; the latest version wins
    settings/         updates to settings; the latest version wins
    sent_series/      series sent back to the accounting system
    sent_flags/       closed flags sent back to the accounting system
    carried/          rows of the tables above carried over after a refresh of the loaded ledger
    decisions/        per job, the outcome each run decided for each of its targets
    runs/             run state markers: started, finished or abandoned
    sources/          the export or loaded ledger that the store is bound to

A store on an export is bound to those exact files. A store on a loaded ledger is bound to the
ledger's identity and remains valid across refreshes; see ``cashward.sources.revisions``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashward.ledger import SETTING_KEY, YEAR_KEY, DerivedLedger, Ledger
from cashward.plans.scratch import scratch_scope
from cashward.plans.skipping import PruningFilter
from cashward.sources.claims import claim_folder, claim_folder_for_tables
from cashward.sources.fingerprints import listing_fingerprint
from cashward.sources.revisions import StoreRevision
from cashward.sources.run_table import (
    LONG_NOTE_WRITE_OPTIONS,
    STEP_SEPARATOR,
    RunTable,
    validate_run_id,
    get_latest_records,
)
from cashward.sources.runs import ABANDONED, FINISHED, RunLog


class LedgerStore:
    """Changes to the ``base`` ledger, persisted under ``path``."""

    def __init__(self, base: Ledger, path: str):
        self.path = path.rstrip("/")
        # A view of this same store already includes its changes, which must not be applied twice.
        is_own_view = isinstance(base, _StoredLedger) and base.store.path == self.path
        self.base = base.store.base if is_own_view else base
        if self.path in self.base.stores:
            raise ValueError(
                f"This ledger includes {self.path} already; pass the export instead."
            )
        self.spark = base.spark
        self.runs = RunLog(self.spark, self.path)
        self._tables: dict[str, RunTable] = {}
        self._listing = cache(
            lambda table_name: listing_fingerprint(self.base.table(table_name))
        )

    def table(self, table_name: str) -> RunTable:
        """Return a store table with its full history, excluding abandoned runs."""
        table = RunTable(
            self.spark,
            f"{self.path}/{table_name}",
            lambda run_name: self.runs.ending(run_name) == ABANDONED,
            LONG_NOTE_WRITE_OPTIONS if table_name.endswith("gl_lines") else None,
        )
        return self._tables.setdefault(table_name, table)

    def standing(self, table_name: str) -> DataFrame | None:
        """Return the stored rows not yet reflected in the base ledger, or None if there are none."""
        return (
            self.revision().standing(table_name)
            if self.base.origin
            else self.table(table_name).read()
        )

    def revision(self) -> StoreRevision:
        """Return the store's current state as of the revision of its base loaded ledger."""
        return StoreRevision(self.base.origin, self.runs, self.table)

    def append(
        self, table_name: str, run_name: str, build_df: Callable[[], DataFrame]
    ) -> DataFrame:
        """Append a run's rows idempotently, without listing the parts of all earlier runs."""
        table = self.table(table_name)
        # An unfinished run is always the last writer, and a run has at most two parts per table.
        terminal_state = self.runs.ending(run_name.partition(STEP_SEPARATOR)[0])
        return table.append_once(
            run_name, build_df, since=1 if terminal_state else table.last_version() - 1
        )

    def decisions(self, job: str) -> RunTable:
        """Return the job's decision log, which each run writes before making any changes."""
        return self.table(f"decisions/{job}")

    def finished_decisions(self, job: str) -> DataFrame | None:
        """Return the decisions of the job's finished runs, or None if there are none."""
        table = self.decisions(job)
        if not self.runs.unfinished():
            return table.read()
        return table.read(
            [p for p in table.parts() if self.runs.ending(p.run_id) == FINISHED]
        )

    def ledger(self) -> Ledger:
        """Return the ledger with all stored changes applied, as of each table's first access."""
        return _StoredLedger(self)

    def with_changes(
        self, table_name: str, base_df: DataFrame, prune: PruningFilter = lambda df: df
    ) -> DataFrame:
        """Apply a ledger table's stored changes to ``base_df``, all or part of its exported rows.

        ``prune`` filters both the base rows and the changes to a subset of books, in which case the
        result is valid only for those books.
        """
        base_df = prune(base_df)
        if table_name not in _CHANGE_HANDLERS:
            return base_df
        self._claim_base([table_name], record=False)
        change_table, apply_changes = _CHANGE_HANDLERS[table_name]
        changes = self.standing(change_table)
        return base_df if changes is None else apply_changes(base_df, prune(changes))

    @contextmanager
    def run(
        self,
        job: str,
        run_id: str,
        fingerprints: Mapping[str, str] | None = None,
        **request: object,
    ) -> Iterator[str]:
        """Start or resume a run, and yield the name under which it writes its parts.

        An interrupted run has reserved sequences and numbers that are not in the ledger yet. No
        other run may start until it is finished or abandoned, or both would allocate the same
        values. Resuming raises if the ``request`` or the input table ``fingerprints`` have changed.
        """
        validate_run_id(run_id)
        run_name = f"{job}.{run_id}"
        self._claim_base(list(_CHANGE_HANDLERS))
        if self.base.origin and not self.runs.ending(run_name):
            self.revision().prepare_for(run_name)
        self.runs.start(run_name, request, fingerprints)
        with scratch_scope():
            yield run_name
        self.runs.finish(run_name)

    def listings(self, table_names: Sequence[str]) -> dict[str, str]:
        """Return file listing fingerprints for the exported tables. A loaded ledger needs none."""
        existing_tables = [] if self.base.origin else filter(self.base.has, table_names)
        return {table_name: self._listing(table_name) for table_name in existing_tables}

    def _claim_base(self, table_names: Sequence[str], record: bool = True) -> None:
        ledger_id = self.base.origin and self.base.origin.identify()
        error_message = f"{self.path} was started on another export or loaded ledger; use a new folder."
        claim_folder(
            self.spark, f"{self.path}/sources/ledger", ledger_id, error_message, record
        )
        error_hint = (
            "use a new folder, or work on a loaded ledger, which can be refreshed"
        )
        claim_folder_for_tables(
            self.spark,
            self.path,
            self.listings(table_names),
            self.path,
            error_hint,
            record,
        )


class _StoredLedger(DerivedLedger):
    def __init__(self, store: LedgerStore):
        super().__init__(
            store.base,
            lambda base, table_name: store.with_changes(
                table_name, base.table(table_name)
            ),
        )
        self.stores |= {store.path}
        # A store built on this view cannot track refreshes, so it uses file fingerprints instead.
        self.origin = None
        self.store = store


def _append_posted_lines(gl_lines: DataFrame, posted: DataFrame) -> DataFrame:
    return gl_lines.unionByName(posted.selectExpr(*gl_lines.columns))


def with_flags(years: DataFrame, flags: DataFrame) -> DataFrame:
    """Override each year's ``is_closed`` with its latest stored flag, if it has one."""
    latest_df = get_latest_records(flags, YEAR_KEY).selectExpr(
        *YEAR_KEY, "is_closed AS new_flag"
    )
    return (
        years.join(latest_df, YEAR_KEY, "left")
        .withColumn("is_closed", F.expr("coalesce(new_flag, is_closed)"))
        .drop("new_flag")
    )


def _upsert_settings(settings: DataFrame, changes: DataFrame) -> DataFrame:
    latest_df = get_latest_records(changes, SETTING_KEY).drop("version")
    return settings.join(changes, SETTING_KEY, "left_anti").unionByName(latest_df)


# Maps each ledger table that jobs modify to its change table and the function that applies it.
_CHANGE_HANDLERS = {
    "gl_lines": ("gl_lines", _append_posted_lines),
    "years": ("year_flags", with_flags),
    "settings": ("settings", _upsert_settings),
}
