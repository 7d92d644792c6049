"""Refresh compares rows only in blocks whose digests differ, and still detects every change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cashward import load_ledger, open_export
from cashward.jobs import refresh
from cashward.sources import blocks
from cashward.sources.fingerprints import content_fingerprints
from tests.support.compare import collect_row_counts
from tests.support.example import add_series, example_books


@pytest.fixture
def export(spark_at_scale, tmp_path):
    """Return the example book with 6,400 GL lines."""
    books = example_books(1)
    add_series(books, 1, 7, "copied")
    ledger = open_export(spark_at_scale, books.write(tmp_path))
    line_df = ledger.gl_lines.filter("amount > 0")
    line_ids = F.expr("explode(sequence(0L, 6399L))")
    return ledger.replace(gl_lines=line_df.withColumn("line_id", line_ids))


@pytest.fixture
def compared(monkeypatch) -> dict[str, tuple[int, int]]:
    """Record the stored and incoming row counts of each diff join, keyed by ID column."""
    row_counts = {}
    original_differences = refresh.differences

    def spy_differences(old, new, key):
        row_counts[key[1]] = (old.count(), new.count())
        return original_differences(old, new, key)

    monkeypatch.setattr(refresh, "differences", spy_differences)
    return row_counts


def test_block_digests_sum_to_content_fingerprints(export):
    tables = {
        name: export.table(name)
        for name in ("accounts", "settings", "items", "requests")
    }
    fingerprints = blocks.fingerprints_from_digests(
        blocks.compute_block_digests(tables), tables
    )
    assert fingerprints == content_fingerprints(tables)


def test_refresh_joins_only_rows_in_changed_blocks(export, compared, output):
    old_df = export.gl_lines.filter("line_id != 100")
    load_ledger(export.replace(gl_lines=old_df), output, ["years", "gl_lines"])
    amount_with_null = F.expr("if(line_id = 3000, NULL, amount)")
    new_df = export.gl_lines.filter("line_id < 6336").withColumn(
        "amount", amount_with_null
    )
    result = refresh.refresh_loaded(export.replace(gl_lines=new_df), output, "july")
    assert compared == {"line_id": (63 + 64 + 64, 64 + 64)}
    deleted = [(line_id, "deleted") for line_id in range(6336, 6400)]
    expected_changes = dict.fromkeys(
        [(100, "inserted"), (3000, "updated"), *deleted], 1
    )
    assert (
        collect_row_counts(result.changes["gl_lines"], "line_id", "change")
        == expected_changes
    )
    assert result.changes["years"].isEmpty()
    assert collect_row_counts(result.ledger.gl_lines) == collect_row_counts(new_df)


def test_items_correction_joins_only_items_table(export, compared, output):
    misdated_df = export.items.withColumn("doc_date", F.expr("doc_date + 1"))
    load_ledger(export.replace(items=misdated_df), output)
    impact_df = refresh.apply_correction(export, output, "fix")
    assert list(compared) == ["item_id"]
    assert collect_row_counts(impact_df, "difference") == {(0,): 8}


def test_as_loaded_fingerprints_ignore_duplicate_rows(spark, messy_dir):
    ledger = open_export(spark, messy_dir)
    deduplicated = {
        name: ledger.table(name).distinct() for name in ("receipts", "staged_lines")
    }
    duplicated = {name: df.union(df) for name, df in deduplicated.items()}
    fingerprints = content_fingerprints(deduplicated)
    assert content_fingerprints(duplicated) != fingerprints
    assert content_fingerprints(duplicated, as_loaded=True) == fingerprints
    assert (
        blocks.fingerprints_from_digests(
            blocks.compute_block_digests(duplicated, as_loaded=True), duplicated
        )
        == fingerprints
    )
