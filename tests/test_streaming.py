"""Streaming results match batch results regardless of arrival order or crashes."""

from __future__ import annotations

from collections import Counter
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from cashward import LedgerStore, open_export, stream_export
from cashward.cli import get_commands
from cashward.operators.fiscal import get_cash_basis_years
from cashward.sources import run_table
from cashward.sources.schemas import LAYOUTS
from cashward.streaming.requests import rejected_requests
from cashward.streaming.totals import track_open_balances
from cashward.streaming.upserts import UpsertTable
from tests.support.clerk import ReferenceBookkeeper
from tests.support.compare import (
    run_sql_definition,
    collect_row_counts,
    run_concurrently,
)

STREAMED_TABLES = {
    "stream_close_years": ["yearrequest"],
    "stream_receipt_guard": ["aropen", "cashrcpt"],
    "stream_series_validation": ["glseries"],
    "stream_active_adjustment": ["gltrans"],
    "stream_year_requests": ["yearrequest"],
    "stream_open_balances": ["aropen", "apopen"],
    "stream_prior_year_settled": ["arapply", "apapply"],
    "stream_backdated_postings": ["gltrans"],
}
DELIVERY_COUNT = 2


def _prepare_landing_folder(books, folder: Path, streamed_tables) -> str:
    """Write the static tables and create an empty folder for each streamed table."""
    for name, layout in LAYOUTS.items():
        if name in streamed_tables:
            (folder / f"{name}.parquet").mkdir()
        else:
            pq.write_table(books.exported(layout), folder / f"{name}.parquet")
    return str(folder)


def _write_delivery(books, folder: Path, name: str, delivery_index: int) -> None:
    rows = books.exported(LAYOUTS[name])
    shuffled_indices = Random(name).sample(range(len(rows)), len(rows))
    delivery_rows = rows.take(shuffled_indices[delivery_index::DELIVERY_COUNT])
    pq.write_table(
        delivery_rows, folder / f"{name}.parquet" / f"{delivery_index}.parquet"
    )


def _delete_first_commit(output: Path) -> None:
    """Simulate a crash between the sink write and Spark's checkpoint commit."""
    [commits_dir] = output.rglob("commits")
    (commits_dir / "0").unlink()
    (commits_dir / ".0.crc").unlink(missing_ok=True)


def _run_with_restarts(spark, books, query: str, folder: Path):
    data_dir = _prepare_landing_folder(books, folder, STREAMED_TABLES[query])
    output = folder / "output"
    for delivery_index in range(DELIVERY_COUNT):
        for name in STREAMED_TABLES[query]:
            _write_delivery(books, folder, name, delivery_index)
        if delivery_index == 1:
            _delete_first_commit(output)
        result_df = get_commands()[query](spark, data_dir, str(output))
    return result_df, str(output)


@pytest.fixture(scope="module")
def runs(spark, messy, tmp_path_factory):
    tasks = {
        query: partial(
            _run_with_restarts, spark, messy, query, tmp_path_factory.mktemp(query)
        )
        for query in STREAMED_TABLES
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(run_table, "SNAPSHOT_EVERY", 2)
        return run_concurrently(tasks)


@pytest.mark.parametrize(
    "query", sorted(STREAMED_TABLES.keys() - {"stream_close_years"})
)
def test_matches_sql_with_out_of_order_data_and_replayed_batch(runs, messy_dir, query):
    result_df, _ = runs[query].result()
    assert collect_row_counts(result_df) == Counter(
        run_sql_definition(query, messy_dir)[1]
    )


def test_each_requested_year_is_closed_once(spark, runs, messy):
    result_df, output = runs["stream_close_years"].result()
    years = sorted(
        {(r.book_id, r.year_id) for r in messy.find("requests", action="close")}
    )
    bookkeepers = {
        book_id: ReferenceBookkeeper(messy, book_id)
        for book_id in {book_id for book_id, _ in years}
    }
    outcomes = [
        (book_id, year_id, bookkeepers[book_id].close(year_id))
        for book_id, year_id in years
    ]

    assert collect_row_counts(
        result_df, "book_id", "year_id", "status", "line_count", "closed_after"
    ) == Counter(
        (book_id, year_id, outcome.status, outcome.line_count, outcome.closed_after)
        for book_id, year_id, outcome in outcomes
    )
    # Years that share a counter may be assigned document numbers in either order.
    expected_numbers = Counter(
        (book_id, outcome.doc_number) for book_id, _, outcome in outcomes
    )
    assert collect_row_counts(result_df, "book_id", "doc_number") == expected_numbers

    export = open_export(spark, str(Path(output).parent))
    stored_ledger = LedgerStore(export, output).ledger().for_books(bookkeepers)
    assert collect_row_counts(
        stored_ledger.gl_lines, "book_id", "account_id", "amount"
    ) == Counter(
        (book_id, line.account_id, line.amount)
        for book_id, bookkeeper in bookkeepers.items()
        for line in bookkeeper.lines
    )
    assert collect_row_counts(
        stored_ledger.years, "book_id", "year_id", "is_closed"
    ) == Counter(
        (book_id, *year_state)
        for book_id, bookkeeper in bookkeepers.items()
        for year_state in bookkeeper.closed.items()
    )


def test_requests_with_unsupported_actions_are_quarantined_once(spark, runs, messy):
    _, output = runs["stream_year_requests"].result()
    requests = messy.tables["requests"]
    unsupported_ids = {
        (row.request_id,) for row in requests if row.action not in ("close", "reopen")
    }
    assert collect_row_counts(
        rejected_requests(spark, output).read(), "request_id"
    ) == Counter(unsupported_ids)


@pytest.mark.parametrize("query", STREAMED_TABLES)
def test_empty_source_returns_empty_result(spark, messy, tmp_path, output, query):
    data_dir = _prepare_landing_folder(messy, tmp_path, STREAMED_TABLES[query])
    assert get_commands()[query](spark, data_dir, output).isEmpty()


def test_running_job_processes_new_files(spark, messy, messy_dir, tmp_path, output):
    data_dir = _prepare_landing_folder(messy, tmp_path, ["aropen"])
    years_df = get_cash_basis_years(open_export(spark, data_dir))
    job = track_open_balances(stream_export(spark, data_dir, "items"), years_df, output)
    query = job.start(interval="0 seconds")
    try:
        query.processAllAvailable()
        assert set(collect_row_counts(job.result(), "component")) == {("AP_OPEN",)}
        (tmp_path / "aropen.parquet" / "all.parquet").hardlink_to(
            f"{messy_dir}/aropen.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_row_counts(job.result()) == Counter(
        run_sql_definition("stream_open_balances", messy_dir)[1]
    )


def test_read_starts_from_latest_snapshot(spark, output, monkeypatch):
    monkeypatch.setattr(run_table, "SNAPSHOT_EVERY", 3)
    table = UpsertTable(spark, output, {"id": "BIGINT"}, {"hits": "BIGINT"})
    for batch_id in (0, 1, 2, 2, 3):
        batch_df = spark.range(batch_id, batch_id + 2).selectExpr("id", "1 AS hits")
        table.merge(batch_id, batch_df, hits="sum(hits)")
    assert dict(table.read().collect()) == {0: 1, 1: 2, 2: 2, 3: 2, 4: 1}
    parts_read = {
        Path(file).parent.name.rpartition("-")[2] for file in table.read().inputFiles()
    }
    assert parts_read == {"~snapshot", "batch.3"}
