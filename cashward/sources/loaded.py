"""Storage for a loaded ledger's typed tables, and entry points for opening any ledger folder.

A loaded ledger has a permanent *identity*, and each finished refresh creates a new *revision*::

    identity/     the ledger's unique id
    tables/       per table, the initial load and the appends or full rewrites from refreshes
    changes/      per table and refresh, the rows that were inserted, updated or deleted
    revisions/    the order of the refreshes

Each table part stores the fingerprints of its rows, so it can be compared with an export without
being scanned.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession

from cashward.functions.documents import SIDES
from cashward.ledger import ITEM_KEY, Ledger
from cashward.plans.scratch import materialize
from cashward.sources import files, placement
from cashward.sources.claims import make_marker_name
from cashward.sources.exports import open_export
from cashward.sources.fingerprints import combine_fingerprints, observe_fingerprints
from cashward.sources.run_table import STEP_SEPARATOR, Part, RunTable
from cashward.sources.runs import FINISHED, RunLog
from cashward.sources.schemas import MissingTableError, get_layouts
from cashward.sources.store import LedgerStore

INITIAL_LOAD = "load"

# Step name of a part that holds appended rows. Any other part is a full snapshot, and its step
# is its bucket count if it is bucketed.
_ADDED = "added"


class LoadedTable:
    """A table stored as its latest full snapshot plus later appends. Reads never need a join."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.changes = RunTable(spark, f"{folder}/changes/{name}")
        self._copies = RunTable(spark, f"{folder}/tables/{name}")
        self._spark, self._name = spark, name

    def has_part_of(self, *run_ids: str) -> bool:
        """Return whether any of the given runs has written a part of this table."""
        return any(part.run in run_ids for part in self._copies.parts())

    def write(self, run_id: str, df: DataFrame, added: DataFrame | None = None) -> None:
        """Write a run's snapshot idempotently, or only the ``added`` rows if nothing else changed.

        Bucketed items are always rewritten in full, since each bucket must remain one sorted file.
        Duplicate exported rows are stored once.
        """
        if self.has_part_of(run_id):
            return
        observation = Observation()
        observe = partial(observe_fingerprints, observation, self._name, df.columns)
        if num_buckets := self._bucket_count(df):
            step, output_df = num_buckets, observe(
                df.repartition(num_buckets, *ITEM_KEY)
            )
            save = partial(placement.save_bucketed, self._spark, num_buckets)
        else:
            step = "" if added is None else _ADDED
            output_df = placement.cluster_by_book(
                self._name, df if added is None else added, observe
            )
            save = partial(
                DataFrameWriter.parquet,
                partitionBy=placement.get_partition_column(output_df),
            )

        def save_with_fingerprints(writer: DataFrameWriter, path: str) -> None:
            save(writer, path)
            for export_name, fingerprint in observation.get.items():
                folder = _fingerprint_folder(path, export_name, df.columns)
                files.touch(self._spark, f"{folder}/{fingerprint.replace('/', '_')}")

        part_name = f"{run_id}{STEP_SEPARATOR}{step}" if step else run_id
        self._copies.append_once(
            part_name, lambda: output_df, save=save_with_fingerprints
        )

    def read(
        self,
        run_ids: Collection[str],
        get_buckets: Callable[[], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table as of ``run_ids``. Book partitions outside ``get_buckets()`` may be pruned."""
        df = None
        for part in self._parts_after(run_ids):
            part_df = self._scan(part, get_buckets)
            df = part_df if df is None else part_df.unionByName(df)
        return df

    def noted_fingerprints(
        self, run_ids: Collection[str], columns: list[str]
    ) -> dict[str, str]:
        """Return the stored ``content_fingerprints`` of ``columns`` as of ``run_ids``, without a scan.

        The result is empty if a part has different columns or its writer stopped before saving them.
        """
        parts = self._parts_after(run_ids)
        fingerprints = {}
        for export_name in (layout.name for layout in get_layouts(self._name)):
            folders = (
                _fingerprint_folder(part.path, export_name, columns) for part in parts
            )
            markers = [files.list_names(self._spark, folder) for folder in folders]
            if not all(markers):
                return {}
            fingerprints[export_name] = combine_fingerprints(
                marker.replace("_", "/") for [marker] in markers
            )
        return fingerprints

    def _parts_after(self, run_ids: Collection[str]) -> list[Part]:
        parts = []
        for part in (part for part in self._copies.parts() if part.run in run_ids):
            parts.append(part)
            if part.step != _ADDED:
                return parts
        raise MissingTableError(
            f"Table {self._name} was not loaded into {self._copies.path}."
        )

    def _bucket_count(self, df: DataFrame) -> int | None:
        if not placement.needs_bucketing(self._name, df):
            return None
        previous_counts = (
            int(part.step) for part in self._copies.parts() if part.step.isdigit()
        )
        return placement.choose_item_bucket_count(df, next(previous_counts, None))

    def _scan(
        self, part: Part, get_buckets: Callable[[], DataFrame] | None
    ) -> DataFrame:
        if part.step.isdigit():
            return placement.read_bucketed(self._spark, int(part.step), part.path).drop(
                "version"
            )
        df = self._spark.read.parquet(part.path).drop("version")
        if not (partition_column := placement.get_partition_column(df)):
            return df
        return (
            placement.prune_to_buckets(df, get_buckets()) if get_buckets else df
        ).drop(partition_column)


class LoadedLedger(Ledger):
    """The tables in ``folder`` as of the given ``refreshes``, by default all finished ones.

    Reads are snapshot-isolated: refreshes that are in progress or start later are not visible.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        refreshes: Sequence[str] | None = None,
        get_buckets: Callable[[], DataFrame] | None = None,
    ):
        self.folder = folder.rstrip("/")
        self.refreshes = (
            _list_finished_refreshes(spark, self.folder)
            if refreshes is None
            else refreshes
        )
        run_ids = {INITIAL_LOAD, *self.refreshes}
        super().__init__(
            spark, lambda name: self.stored(name).read(run_ids, get_buckets)
        )
        self.origin = self

    @property
    def revision(self) -> int:
        """The number of refreshes included in this snapshot."""
        return len(self.refreshes)

    def identify(self) -> str:
        """Return the location-independent id that stores use for this ledger, created on first use."""
        return files.get_or_create_folder_id(self.spark, f"{self.folder}/identity")

    def enlist(self, run_id: str) -> None:
        """Register a refresh as the next revision. It becomes visible when its run finishes."""
        files.touch(
            self.spark, f"{self.folder}/revisions/{self.revision + 1:06d}-{run_id}"
        )

    def stored(self, name: str) -> LoadedTable:
        """Return the storage handle for a table."""
        return LoadedTable(self.spark, self.folder, name)

    def has(self, name: str) -> bool:
        return self.stored(name).has_part_of(INITIAL_LOAD, *self.refreshes)

    def noted_fingerprints(self, name: str, columns: list[str]) -> dict[str, str]:
        """Return a table's fingerprints stored at write time, or an empty dict if a scan is needed."""
        run_ids = {INITIAL_LOAD, *self.refreshes}
        return (
            self.stored(name).noted_fingerprints(run_ids, columns)
            if self.has(name)
            else {}
        )

    def at(self, revision: int) -> LoadedLedger:
        """Return the ledger as of an earlier revision."""
        return LoadedLedger(self.spark, self.folder, self.refreshes[:revision])

    def changes_since(self, revision: int, name: str) -> DataFrame | None:
        """Return a table's rows changed after ``revision``, with the ``change`` type of each."""
        changes = self.stored(name).changes
        later_refreshes = self.refreshes[revision:]
        return changes.read(
            [part for part in changes.parts() if part.run in later_refreshes]
        )

    def near(self, books: DataFrame) -> Ledger:
        get_buckets = cache(lambda: materialize(placement.get_book_buckets(books)))
        pruned = LoadedLedger(self.spark, self.folder, self.refreshes, get_buckets)
        pruned.origin = self.origin
        return pruned


def open_loaded(
    spark: SparkSession, folder: str, sides: Collection[str] = SIDES
) -> Ledger:
    """Open a folder written by ``load_ledger``."""

    def filter_by_side(ledger: Ledger, name: str) -> DataFrame:
        df = ledger.table(name)
        return df.filter(df.side.isin(*sides)) if "side" in df.columns else df

    return LoadedLedger(spark, folder).derived(filter_by_side)


def open_ledger(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    sides: Collection[str] = SIDES,
) -> Ledger:
    """Open a Parquet export or a loaded ledger, including any job output in ``store``."""
    if files.exists(spark, f"{folder}/tables"):
        ledger = open_loaded(spark, folder, sides)
    else:
        ledger = open_export(spark, folder, sides=sides)
    if store is None:
        return ledger
    if not files.exists(spark, f"{store}/runs") and not files.exists(
        spark, f"{store}/tables"
    ):
        raise ValueError(f"No job has stored anything in {store}.")
    return LedgerStore(ledger, store).ledger()


def _fingerprint_folder(part_path: str, export_name: str, columns: list[str]) -> str:
    """Return a part's fingerprint folder. The leading underscore makes Spark's readers skip it."""
    return f"{part_path}/_fingerprints/{export_name}-{make_marker_name(columns)}"


def _list_finished_refreshes(spark: SparkSession, folder: str) -> list[str]:
    run_log = RunLog(spark, folder)
    markers = sorted(files.list_names(spark, f"{folder}/revisions"))
    run_ids = (marker.partition("-")[2] for marker in markers)
    return [run_id for run_id in run_ids if run_log.ending(run_id) == FINISHED]
