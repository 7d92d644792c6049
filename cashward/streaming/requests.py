"""Streaming jobs for close and reopen requests: maintain a work list, or close years immediately."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cashward.functions.expressions import first_matching_label, named_columns
from cashward.jobs.closing import process_request_queue, with_posted_totals
from cashward.ledger import BOOK_KEY, YEAR_KEY, Ledger
from cashward.operators.decisions import (
    resolve_target_years,
    with_document_totals,
    with_entries,
)
from cashward.operators.numbering import build_numbering_summary
from cashward.operators.replay import IS_KNOWN_ACTION, QUEUE_POSITION, decide_queue
from cashward.plans.frames import conform_to_schema, create_empty_frame
from cashward.plans.skew import lookup_join
from cashward.plans.skipping import cluster_by_range, build_pruning_filter
from cashward.sources.run_table import RunTable
from cashward.sources.store import LedgerStore
from cashward.streaming.job import StreamJob, for_each_stateful_batch
from cashward.streaming.lookups import StaticLookupTable
from cashward.streaming.upserts import UpsertTable

_YEAR_KEY = {"book_id": "BIGINT", "year_id": "BIGINT"}
_LATEST_REQUEST_COLUMNS = {
    "request_id": "BIGINT",
    "action": "STRING",
    "work": "STRING",
    "requested_at": "TIMESTAMP_NTZ",
}
_CLOSE_OUTCOME_COLUMNS = _YEAR_KEY | {
    "status": "STRING",
    "doc_number": "STRING",
    "line_count": "BIGINT",
    "credit_total": "DECIMAL(38, 2)",
    "closed_after": "BOOLEAN",
}
_CLOSING_JOB = "close_on_request"
_WRITTEN_TABLES = (f"decisions/{_CLOSING_JOB}", "gl_lines", "year_flags")


def track_year_requests(
    requests: DataFrame, years: DataFrame, output: str
) -> StreamJob:
    """Track the latest request for each requested year and the ``work`` it still requires.

    Requests with an action other than close or reopen are routed to ``rejected_requests``.
    """
    spark = requests.sparkSession
    job_dir = f"{output}/work_list"
    values = {"request_count": "BIGINT"} | _LATEST_REQUEST_COLUMNS
    work_list = UpsertTable(spark, f"{job_dir}/table", _YEAR_KEY, values)
    rejected_table = rejected_requests(spark, output)
    latest_aggs = {
        name: f"max_by({name}, {QUEUE_POSITION})" for name in _LATEST_REQUEST_COLUMNS
    }
    year_flags = years.selectExpr(*YEAR_KEY, "is_closed IS TRUE AS is_closed")
    work_expr = first_matching_label(
        {
            "UNKNOWN_YEAR": "is_closed IS NULL",
            "CLOSE": "action = 'close' AND NOT is_closed",
            "REOPEN": "action = 'reopen' AND is_closed",
        },
        otherwise="NONE",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_table.append_batch(
            batch_id, lambda: batch_df.filter(f"{IS_KNOWN_ACTION} IS NOT TRUE")
        )
        rejected_table.snapshot(rejected_table.last_version())
        pruned_flags = build_pruning_filter(batch_df, "book_id")(year_flags)
        valid_df = lookup_join(
            batch_df.filter(IS_KNOWN_ACTION),
            pruned_flags,
            YEAR_KEY,
            "request_id",
            "left",
        )
        updates_df = valid_df.selectExpr(
            "*", f"{work_expr} AS work", "1 AS request_count"
        )
        work_list.merge(
            batch_id, updates_df, request_count="sum(request_count)", **latest_aggs
        )

    writer = for_each_stateful_batch(
        requests.dropDuplicates(["request_id"]), process_batch
    )
    return StreamJob(
        writer, f"{job_dir}/checkpoint", lambda: work_list.read().drop("requested_at")
    )


def rejected_requests(spark: SparkSession, output: str) -> RunTable:
    """Return the table of requests rejected by ``track_year_requests``."""
    return RunTable(spark, f"{output}/work_list/rejected")


def close_on_request(requests: DataFrame, ledger: Ledger, output: str) -> StreamJob:
    """Adjust and close each year when its first close request arrives.

    Each micro-batch is a run on the ledger stored in ``output``, named after the batch ID. A batch
    that Spark replays after a crash therefore resumes its run instead of posting twice. When reading
    earlier decisions and postings, a batch scans only the Parquet pages that contain its books.
    """
    store = LedgerStore(ledger, output)
    decide = _build_close_decider(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_requests = (
            batch_df.groupBy(*YEAR_KEY, "action")
            .agg(*named_columns(earliest=f"min({QUEUE_POSITION})"))
            .selectExpr(*YEAR_KEY, "action", "earliest.*")
        )
        with store.run(_CLOSING_JOB, str(batch_id)) as run:
            process_request_queue(
                store, run, _CLOSING_JOB, first_requests, YEAR_KEY, decide
            )
            table_versions = {
                table: table.last_version()
                for table in map(store.table, _WRITTEN_TABLES)
            }
        # Snapshot only after the run commits: a snapshot would not reflect the run being abandoned.
        for table, version in table_versions.items():
            table.snapshot(version, lambda df: cluster_by_range(df, BOOK_KEY))

    def read_outcomes() -> DataFrame:
        decisions = store.finished_decisions(_CLOSING_JOB)
        if decisions is None:
            return create_empty_frame(store.spark, _CLOSE_OUTCOME_COLUMNS)
        posted_lines = store.table("gl_lines").read()
        return conform_to_schema(
            with_posted_totals(decisions, posted_lines, "year_id"),
            _CLOSE_OUTCOME_COLUMNS,
        )

    writer = requests.filter("action = 'close'").writeStream.foreachBatch(process_batch)
    return StreamJob(writer, f"{store.path}/checkpoints/{_CLOSING_JOB}", read_outcomes)


def _build_close_decider(store: LedgerStore) -> Callable[[DataFrame], DataFrame]:
    """Pre-aggregate the export so a batch needs only its books' totals and the stored changes."""
    export = store.base

    def build_book_lookup(
        name: str, tables: list[str], build: Callable[[], DataFrame]
    ) -> StaticLookupTable:
        sources = [export.table(table) for table in tables]
        return StaticLookupTable(
            f"{store.path}/lookups/{name}", BOOK_KEY, sources, build
        )

    # Eligibility depends on the settings, which a job may change, so aggregate every year.
    document_tables = ["years", "periods", "items", "applications", "receipts"]
    years_lookup = build_book_lookup(
        "years",
        document_tables,
        lambda: with_document_totals(export.years, export, "true"),
    )
    settings_lookup = build_book_lookup(
        "settings", ["settings"], lambda: export.settings
    )
    journal_tables = ["gl_lines", *filter(export.has, ["staged_lines"])]
    numbering_lookup = build_book_lookup(
        "numbering", journal_tables, lambda: build_numbering_summary(export)
    )

    def decide(requests: DataFrame) -> DataFrame:
        prune = build_pruning_filter(requests, "book_id")
        years_with_totals = prune(years_lookup.near(requests))
        current_ledger = export.replace(
            years=store.with_changes(
                "years", years_with_totals.select(*export.years.columns), prune
            ),
            settings=store.with_changes(
                "settings", settings_lookup.near(requests), prune
            ),
        )
        totals = years_with_totals.drop("start_date", "end_date", "is_closed")
        target_years = resolve_target_years(current_ledger, requests).join(
            totals, YEAR_KEY, "left"
        )
        lines = store.with_changes("gl_lines", numbering_lookup.near(requests), prune)
        return decide_queue(requests, with_entries(target_years, lines), lines)

    return decide
