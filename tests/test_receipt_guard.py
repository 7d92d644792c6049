"""Tests that the receipt guard stores each seen row once, in files rather than executor memory."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cashward.sources import run_table
from cashward.sources.claims import ReuseError
from cashward.sources.schemas import LAYOUTS
from cashward.streaming.queries import stream_receipt_guard
from tests.support.books import Books
from tests.support.compare import collect_row_counts

COMMON_FIELDS = {"book_id": 1, "party_id": 1, "dist_date": "2018-01-01", "amount": 5}
MEMO_FIELDS = {
    "side": "AR",
    "doc_type": "C",
    "is_open": True,
    "notes": "Unapplied from C-1",
}
RECEIPT_FIELDS = {"funds_type": "C", "doc_number": "1", "is_void": False}


def _write_delivery(
    data_dir: Path, delivery_id: int, memo_ids: list[int], receipt_ids: list[int]
) -> None:
    books = Books()
    for item_id in memo_ids:
        books.add("items", **COMMON_FIELDS, **MEMO_FIELDS, item_id=item_id)
    for receipt_id in receipt_ids:
        books.add("receipts", **COMMON_FIELDS, **RECEIPT_FIELDS, receipt_id=receipt_id)
    for name in ("aropen", "cashrcpt"):
        landing_dir = data_dir / f"{name}.parquet"
        landing_dir.mkdir(exist_ok=True)
        pq.write_table(
            books.exported(LAYOUTS[name]), landing_dir / f"{delivery_id}.parquet"
        )


def test_handles_late_and_duplicate_rows_without_state_store(
    spark_at_scale, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(run_table, "SNAPSHOT_EVERY", 2)
    for delivery_id, row_ids in enumerate([([], [7]), ([1], []), ([2], [7, 8])]):
        _write_delivery(tmp_path, delivery_id, *row_ids)
        alerts_df = stream_receipt_guard(spark_at_scale, str(tmp_path), output)
    assert collect_row_counts(alerts_df, "item_id", "receipt_id") == {
        (1, 7): 1,
        (1, 8): 1,
        (2, 7): 1,
        (2, 8): 1,
    }
    assert not list(Path(output).rglob("state"))
    assert (
        run_table.RunTable(spark_at_scale, f"{output}/receipt_alerts/seen")
        .read()
        .count()
        == 5
    )


def test_rejects_output_with_existing_streaming_state(spark, tmp_path, output):
    _write_delivery(tmp_path, 0, [1], [7])
    Path(output, "receipt_alerts", "ways").mkdir(parents=True)
    with pytest.raises(ReuseError, match="use a new folder"):
        stream_receipt_guard(spark, str(tmp_path), output)
