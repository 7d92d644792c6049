"""Data skipping: a batch reads the stored rows for its own books and prunes nearly all others."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from cashward import open_export, stream_export
from cashward.plans.sizing import SMALL_INPUT_BYTES
from cashward.plans.skipping import build_covering_predicate, build_pruning_filter
from cashward.sources import run_table
from cashward.sources.run_table import RunTable
from cashward.sources.schemas import LAYOUTS
from cashward.sources.store import LedgerStore
from cashward.streaming.requests import close_on_request, track_year_requests
from cashward.streaming.upserts import UpsertTable
from tests.support.compare import collect_row_counts
from tests.support.example import Y2017, Y2018, example_books

STORED_ROW_COUNT = 1_000_000


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that treats every table as large, with AQE off to expose scan metrics."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES, "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def _get_file_scans(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = map(leaves.apply, range(leaves.size()))
    return [scan for scan in scans if "parquet" in scan.nodeName()]


def _count_scanned_rows(executed_df: DataFrame) -> int:
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in _get_file_scans(executed_df)
    )


@pytest.mark.parametrize(
    "value, count",
    [
        ("id", 0),
        ("if(id = 0, NULL, id * 7 - 20)", 9),
        ("id * id - 500000", 3000),
        (
            "if(id % 2 = 0, 9223372036854775807 - id, -9223372036854775808 + (id - 1))",
            3000,
        ),
    ],
)
def test_predicate_covers_all_keys_with_bounded_size(spark, value, count):
    keys_df = spark.range(count).selectExpr(f"{value} AS book_id")
    predicate = build_covering_predicate(keys_df, "book_id")
    assert collect_row_counts(keys_df.filter(predicate)) == collect_row_counts(
        keys_df.dropna()
    )
    assert predicate.count(" OR ") < 64


def test_pruning_filter_excludes_gap_between_distant_key_ranges(large):
    keys_df = large.range(2000).union(large.range(900_000, 902_000))
    assert (
        build_pruning_filter(keys_df, "id")(large.range(STORED_ROW_COUNT)).count()
        == 4000
    )


@pytest.mark.parametrize("batches", [1, 2], ids=["from a batch", "from a snapshot"])
def test_merge_skips_parquet_pages_of_other_books(large, output, monkeypatch, batches):
    monkeypatch.setattr(run_table, "SNAPSHOT_EVERY", 2)
    table = UpsertTable(large, output, {"book_id": "BIGINT"}, {"hits": "BIGINT"})
    unsorted_df = large.range(STORED_ROW_COUNT).selectExpr(
        f"id * 7919 % {STORED_ROW_COUNT} AS book_id"
    )
    for batch_id in range(batches):
        table.merge(
            batch_id, unsorted_df.selectExpr("*", "1 AS hits"), hits="sum(hits)"
        )

    for count in (3, 5000):
        matched_df = table.read(
            keys=large.range(500_000, 500_000 + count).toDF("book_id")
        )
        assert dict(matched_df.collect()) == dict.fromkeys(
            range(500_000, 500_000 + count), batches
        )
        assert _count_scanned_rows(matched_df) < STORED_ROW_COUNT / 10


def _run_request_batches(spark, tmp_path, make_job, batches):
    """Stream close requests for ``batches`` of (book, year) pairs and return the final result."""
    books = example_books(1, 2)
    for index, (book_id, year_id) in enumerate(
        year for batch in batches for year in batch
    ):
        request = {"request_id": index, "action": "close", "requested_at": "2019-01-01"}
        books.add("requests", book_id=book_id, year_id=year_id, **request)
    landing_dir = tmp_path / "landing" / "yearrequest.parquet"
    landing_dir.mkdir(parents=True)
    requests_df = stream_export(spark, str(landing_dir.parent), "requests")
    job = make_job(
        requests_df, open_export(spark, books.write(tmp_path)), str(tmp_path / "output")
    )
    rows = books.exported(LAYOUTS["yearrequest"])
    for index, batch in enumerate(batches):
        pq.write_table(rows[: len(batch)], landing_dir / f"{index}.parquet")
        rows = rows[len(batch) :]
        result_df = job.catch_up()
    return result_df


def test_close_batch_reads_history_only_for_its_own_books(large, tmp_path, monkeypatch):
    monkeypatch.setattr(run_table, "SNAPSHOT_EVERY", 2)
    views = {}
    original_with_changes = LedgerStore.with_changes

    def spy_with_changes(store, name, *args):
        views[name] = original_with_changes(store, name, *args)
        return views[name]

    monkeypatch.setattr(LedgerStore, "with_changes", spy_with_changes)
    batches = [[(1, Y2017), (2, Y2017)], [(2, Y2017), (2, Y2018)]]
    result_df = _run_request_batches(large, tmp_path, close_on_request, batches)

    assert collect_row_counts(result_df, "book_id", "year_id") == Counter(
        [(1, Y2017), (2, Y2017), (2, Y2018)]
    )
    posted_df = RunTable(large, str(tmp_path / "output" / "gl_lines")).read()
    assert set(collect_row_counts(posted_df, "book_id", "sequence")) == {
        (1, 1),
        (2, 1),
        (2, 2),
    }
    for name in ("gl_lines", "years"):
        assert set(collect_row_counts(views[name], "book_id")) == {(2,)}
        pushed_filters = [
            scan.metadata().apply("PushedFilters")
            for scan in _get_file_scans(views[name])
        ]
        assert "EqualTo(book_id,2)" in pushed_filters[-1]


def test_request_counts_accumulate_per_book_across_batches(large, tmp_path):
    def make_job(requests_df, ledger, output):
        return track_year_requests(requests_df, ledger.years, output)

    batches = [[(1, Y2018), (2, Y2018)], [(2, Y2018), (3, Y2018)]]
    result_df = _run_request_batches(large, tmp_path, make_job, batches)
    assert collect_row_counts(result_df, "book_id", "request_count", "work") == Counter(
        [(1, 1, "CLOSE"), (2, 2, "CLOSE"), (3, 1, "UNKNOWN_YEAR")]
    )
