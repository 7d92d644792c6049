"""Tests that micro-batch I/O scales with batch size, not static table size or batch count."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cashward import LedgerStore, open_export, stream_export
from cashward.operators.fiscal import get_cash_basis_years
from cashward.plans.sizing import LOOKUP_BUCKET_BYTES
from cashward.sources import files, run_table
from cashward.sources.run_table import RunTable
from cashward.sources.schemas import LAYOUTS
from cashward.streaming.lookups import StaticLookupTable
from cashward.streaming.monitors import validate_series
from cashward.streaming.requests import close_on_request
from cashward.streaming.totals import track_settlements
from tests.support.compare import collect_row_counts
from tests.support.example import AR, Y2017, Y2018, add_series, example_books

BOOK_IDS = (1, 2)


@pytest.fixture(scope="module")
def bucketed(spark):
    """Return a session in which even the small test tables span multiple lookup buckets."""
    session = spark.newSession()
    session.conf.set(LOOKUP_BUCKET_BYTES, "1000")
    return session


@pytest.fixture
def listings(monkeypatch) -> list[str]:
    """Record every glob pattern passed to ``files.matching`` and every path it returns."""
    recorded, original_matching = [], files.matching

    def matching_spy(spark, pattern):
        paths = original_matching(spark, pattern)
        recorded.extend([pattern, *paths])
        return paths

    monkeypatch.setattr(files, "matching", matching_spy)
    return recorded


def _run_one_batch_per_book(
    spark, tmp_path: Path, stream_table: str, static_tables: list[str], make_job
):
    """Run one micro-batch per book, corrupting the static tables after the first batch."""
    books = example_books(*BOOK_IDS)
    for book_id in BOOK_IDS:
        add_series(books, book_id, 7, "CSHACC-2018-004")
        request = {
            "request_id": book_id,
            "action": "close",
            "requested_at": "2019-01-01",
        }
        books.add("requests", book_id=book_id, year_id=Y2018, **request)
        for sequence in (7, 8):
            line = {
                "line_id": sequence,
                "sequence": sequence,
                "account_id": AR,
                "amount": 0,
            }
            books.add("staged_lines", book_id=book_id, **line)
    layout = LAYOUTS[stream_table]
    landing_dir = tmp_path / "landing" / f"{stream_table}.parquet"
    landing_dir.mkdir(parents=True)
    stream_df = stream_export(
        spark, str(landing_dir.parent), layout.table, sides=["AR"]
    )
    job = make_job(
        stream_df, open_export(spark, books.write(tmp_path)), str(tmp_path / "output")
    )

    rows = books.exported(layout)
    for book_id in BOOK_IDS:
        book_rows = rows.filter(
            [value == book_id for value in rows["book_id"].to_pylist()]
        )
        pq.write_table(book_rows, landing_dir / f"{book_id}.parquet")
        result = job.catch_up()
        for name in static_tables:
            (tmp_path / f"{name}.parquet").write_bytes(b"spoilt for this test")
    return result


def test_validate_series_does_not_reread_general_ledger(bucketed, tmp_path):
    def make_job(staged_df, ledger, output):
        return validate_series(staged_df, ledger.gl_lines, output)

    result = _run_one_batch_per_book(
        bucketed, tmp_path, "glseries", ["gltrans"], make_job
    )
    assert collect_row_counts(result, "sequence", "status") == {
        (7, "ALREADY_POSTED"): 2,
        (8, "READY"): 2,
    }


def test_track_settlements_does_not_reread_item_tables(bucketed, tmp_path):
    def make_job(applications_df, ledger, output):
        return track_settlements(
            applications_df, ledger.items, get_cash_basis_years(ledger), output
        )

    result = _run_one_batch_per_book(
        bucketed, tmp_path, "arapply", ["aropen", "apopen"], make_job
    )
    assert collect_row_counts(result, "year_id", "amount") == {
        (Y2017, 300): 2,
        (Y2018, 520): 2,
    }


def test_close_on_request_does_not_reread_exported_tables(bucketed, tmp_path):
    result = _run_one_batch_per_book(
        bucketed, tmp_path, "yearrequest", list(LAYOUTS), close_on_request
    )
    assert collect_row_counts(result, "doc_number", "line_count") == {
        ("CSHACC-2018-005", 8): 2
    }
    posted_df = RunTable(bucketed, str(tmp_path / "output" / "gl_lines")).read()
    assert collect_row_counts(posted_df, "sequence") == {(9,): 16}


def test_lookup_prunes_partitions_by_key(bucketed, output, capsys):
    df = bucketed.range(3000)
    StaticLookupTable(output, ["id DIV 10"], [df], lambda: df)
    restarted_lookup = StaticLookupTable(
        output, ["id DIV 10"], [df], lambda: pytest.fail("built again")
    )
    pruned_df = restarted_lookup.near(bucketed.range(42, 44))
    assert {(42,), (43,)} <= set(
        collect_row_counts(pruned_df)
    ) and pruned_df.count() < 300
    pruned_df.explain()
    assert "PartitionFilters: [isnotnull(bucket" in capsys.readouterr().out


def test_listing_and_read_costs_do_not_scale_with_batch_history(
    spark, output, listings, monkeypatch
):
    monkeypatch.setattr(run_table, "SNAPSHOT_EVERY", 3)

    def store_batch(batch_id: int) -> int:
        """Append a batch with no cached state, as after a restart; return the listing count."""
        listings.clear()
        table = RunTable(spark, output)
        table.append_batch(batch_id, lambda: spark.range(batch_id, batch_id + 1, 1, 1))
        table.snapshot(table.last_version())
        return len(listings)

    listing_counts = [store_batch(batch_id) for batch_id in [*range(28), 27]]
    df = RunTable(spark, output).read()
    assert sorted(collect_row_counts(df, "id").elements()) == [
        (batch_id,) for batch_id in range(28)
    ]
    assert len({Path(file).parent for file in df.inputFiles()}) == 2
    assert listing_counts[27] < 2 * listing_counts[3]


def test_listing_cost_does_not_scale_with_run_history(
    spark, messy_dir, output, listings
):
    for number in range(1, 1001):
        run = f"close.{number}"
        markers = [f"runs/turns/{number}/{run}@a", f"runs/finished/{run}"]
        for marker in (*markers, f"anything/{number:010d}/a-{run}/_SUCCESS"):
            Path(output, marker).parent.mkdir(parents=True, exist_ok=True)
            Path(output, marker).touch()

    store = LedgerStore(open_export(spark, messy_dir), output)
    with store.run("close", "next") as run:
        store.append("anything", run, lambda: spark.range(1))
    assert len(listings) < 100
    assert store.table("anything").last_version() == 1001
