"""Deliver stored entries and year flags to the accounting system as importable files.

A delivery is a folder in the export layout, containing the new ledger lines and the changed years.
Import a delivery only once it has a ``_READY`` marker, and import deliveries in name order.
The accounting system may renumber the lines, since a refresh matches them by content.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashward.functions.expressions import named_columns
from cashward.functions.money import CREDIT_TOTAL, coalesce_zero
from cashward.jobs.long_notes import write_note_texts
from cashward.jobs.posting import get_job_posted_lines
from cashward.ledger import BOOK_KEY, SERIES_KEY, YEAR_KEY, Ledger
from cashward.operators.carryover import NOTE_KEY, find_mismatched_flags
from cashward.plans.frames import create_empty_frame
from cashward.plans.sieve import sieve
from cashward.plans.skew import lookup_join
from cashward.sources import files
from cashward.sources.claims import ReuseError, claim_folder
from cashward.sources.exports import export_path
from cashward.sources.run_table import (
    LONG_NOTE_WRITE_OPTIONS,
    SUCCESS_MARKER_OPTIONS,
    get_latest_records,
)
from cashward.sources.runs import FINISHED
from cashward.sources.schemas import LAYOUTS, MONEY, Layout
from cashward.sources.store import LedgerStore, with_flags

_JOB_NAME = "hand_back"
_READY = "_READY"
_LINES = LAYOUTS["gltrans"]
_YEARS = LAYOUTS["yearperiod"]


@dataclass(frozen=True)
class DeliveryResult:
    """The data delivered by a run. ``lines`` and ``years`` are read from the files in ``folder``."""

    folder: str
    lines: DataFrame
    years: DataFrame

    @property
    def summary(self) -> DataFrame:
        """One row of totals per delivered series."""
        return self.lines.groupBy(*SERIES_KEY).agg(
            *named_columns(
                doc_number="max(doc_number)",
                sent_lines="count(*)",
                sent_credit=CREDIT_TOTAL,
                note_length="coalesce(sum(length(notes)), 0)",
            )
        )


def hand_back(
    ledger: Ledger, output: str, run_id: str, destination: str
) -> DeliveryResult:
    """Deliver the data in ``output`` that is not in the export and has not been delivered yet.

    Entries are delivered in full, with their notes. A note that is too long for its line is
    written as text files in the delivery's ``notes`` folder. Amounts use the export's type, or a
    wider one if a sum requires it. Each ``destination`` can be used by only one store.
    """
    store = LedgerStore(ledger, output)
    spark = ledger.spark
    destination = destination.rstrip("/")
    sender_id = files.get_or_create_folder_id(spark, f"{store.path}/sender")
    claim_folder(
        spark,
        f"{destination}/_sender",
        sender_id,
        f"{destination} serves another store.",
    )
    with store.run(_JOB_NAME, run_id, destination=destination) as run:
        series = store.append(
            "sent_series", run, lambda: _get_undelivered_series(store)
        )
        flags = store.append("sent_flags", run, lambda: _get_undelivered_flags(store))
        if run not in _find_completed_deliveries(spark, destination):
            if store.runs.ending(run):
                raise ReuseError(
                    f"Run {run} was delivered, and its files have been taken away."
                )
            version = store.table("sent_series").last_version()
            folder = f"{destination}/{version:06d}-{uuid.uuid4().hex[:12]}-{run}"
            _write_delivery_files(store, series, flags, folder)

    # Mark only finished runs as ready. An unfinished run can still be abandoned, which would cause
    # its entries to be delivered again.
    folders_by_run = _find_completed_deliveries(spark, destination)
    for run_name, folder in folders_by_run.items():
        if store.runs.ending(run_name) == FINISHED:
            files.touch(spark, f"{folder}/{_READY}")
    lines, years = (
        layout.to_ledger(
            spark.read.parquet(export_path(folders_by_run[run], layout, "parquet"))
        )
        for layout in (_LINES, _YEARS)
    )
    return DeliveryResult(folders_by_run[run], lines, years)


def ready_deliveries(spark: SparkSession, destination: str) -> list[str]:
    """List the delivery folders that are ready, in import order."""
    return [
        path.rpartition("/")[0]
        for path in files.matching(spark, f"{destination}/*/{_READY}")
    ]


def reconcile_delivered_years(
    close_decisions: DataFrame, delivery: DeliveryResult, ledger: Ledger
) -> DataFrame:
    """For each close decision, report what was delivered and how often it appears in ``ledger``."""
    delivered = delivery.summary
    doc_key = [*BOOK_KEY, "doc_number"]
    series_counts = (
        sieve(ledger.gl_lines.select(*doc_key, "sequence"), delivery.lines, doc_key)
        .groupBy(*doc_key)
        .agg(*named_columns(series_after="count(DISTINCT sequence)"))
    )
    entries = delivered.join(series_counts, doc_key, "left")
    return (
        lookup_join(
            close_decisions.select(*YEAR_KEY, "sequence"),
            entries,
            SERIES_KEY,
            "year_id",
            "left",
        )
        .join(delivery.years.select(*YEAR_KEY, "is_closed"), YEAR_KEY, "left")
        .selectExpr(
            *YEAR_KEY,
            "doc_number",
            "coalesce(sent_lines, 0) AS sent_lines",
            f"{coalesce_zero('sent_credit')} AS sent_credit",
            "coalesce(note_length, 0) AS note_length",
            "is_closed IS TRUE AS sent_closed",
            "coalesce(series_after, 0) AS series_after",
        )
    )


def _get_undelivered_series(store: LedgerStore) -> DataFrame:
    series = get_job_posted_lines(store).select(*SERIES_KEY).distinct()
    delivered = store.standing("sent_series")
    return (
        series if delivered is None else series.join(delivered, SERIES_KEY, "left_anti")
    )


def _get_undelivered_flags(store: LedgerStore) -> DataFrame:
    """Return the flags the accounting system would still lack after importing prior deliveries."""
    flags = store.standing("year_flags")
    delivered = store.standing("sent_flags")
    if flags is None:
        return create_empty_frame(
            store.spark, dict.fromkeys(YEAR_KEY, "BIGINT") | {"is_closed": "BOOLEAN"}
        )
    expected_years = (
        store.base.years
        if delivered is None
        else with_flags(store.base.years, delivered)
    )
    return find_mismatched_flags(
        get_latest_records(flags, YEAR_KEY).drop("version"), expected_years
    )


def _write_delivery_files(
    store: LedgerStore, series: DataFrame, flags: DataFrame, folder: str
) -> None:
    """Write a delivery. Years are written last, so their presence means the folder is complete."""
    lines = lookup_join(get_job_posted_lines(store), series, SERIES_KEY, "line_id")
    downcast_amount = F.col("amount").try_cast(MONEY)
    if lines.filter(~downcast_amount.eqNullSafe(F.col("amount"))).isEmpty():
        lines = lines.withColumn("amount", downcast_amount)
    _write_as(_LINES, lines, folder)
    if (oversized := store.standing("oversized_notes")) is not None:
        note_keys = oversized.join(series, SERIES_KEY).select(*NOTE_KEY)
        if not note_keys.isEmpty():
            pages = lookup_join(
                store.standing("note_pages"), note_keys, NOTE_KEY, "page"
            )
            write_note_texts(pages, NOTE_KEY, f"{folder}/notes")
    _write_as(_YEARS, store.base.years.drop("is_closed").join(flags, YEAR_KEY), folder)


def _write_as(layout: Layout, rows: DataFrame, folder: str) -> None:
    writer = layout.to_export(rows).write.options(
        **SUCCESS_MARKER_OPTIONS, **LONG_NOTE_WRITE_OPTIONS
    )
    writer.parquet(export_path(folder, layout, "parquet"))


def _find_completed_deliveries(spark: SparkSession, destination: str) -> dict[str, str]:
    """Map each run to its completed delivery folder, picking one if several attempts completed."""
    marker_suffix = export_path("", _YEARS, "parquet") + "/_SUCCESS"
    markers = files.matching(spark, f"{destination}/*-*-{_JOB_NAME}.*{marker_suffix}")
    folders = [path.removesuffix(marker_suffix) for path in markers] + ready_deliveries(
        spark, destination
    )
    return {folder.rpartition("/")[2].split("-", 2)[2]: folder for folder in folders}
