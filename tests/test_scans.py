"""Jobs avoid redundant scans of large tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cashward import (
    close_years,
    load_ledger,
    open_export,
    reclose_years,
    refresh_loaded,
)
from cashward.jobs import closing
from cashward.operators.carryover import resolve_series_dispositions
from cashward.operators.numbering import (
    get_high_water_marks,
    build_numbering_summary,
    get_reserved_ids,
    with_counters,
)
from cashward.sources.claims import ChangedInputError
from cashward.sources.fingerprints import content_fingerprints
from cashward.sources.loaded import LoadedLedger, LoadedTable
from tests.support.compare import collect_row_counts
from tests.support.example import Y2018, add_series, example_books

FIRST = "CSHACC-2018-001"
SECOND = "CSHACC-2018-002"


def _track_table_scans(ledger, name: str):
    """Return an instrumented ledger and a function that reports the scan count of ``name``."""
    df = ledger.table(name)
    rows_read = ledger.spark.sparkContext.accumulator(0)
    count_udf = F.udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()
    return (
        ledger.replace(**{name: df.filter(count_udf())}),
        lambda: rows_read.value / df.count(),
    )


@pytest.fixture
def books():
    """Return the example book with a synthetic adjustment and invoice in its general ledger."""
    books = example_books(1)
    add_series(books, 1, 7, FIRST)
    add_series(books, 1, 9, "invoice")
    return books


@pytest.fixture
def target(spark_at_scale):
    return spark_at_scale.sql(f"SELECT 1 AS book_id, {Y2018} AS year_id")


def test_close_scans_general_ledger_once(
    spark_at_scale, books, target, tmp_path, output
):
    ledger, get_scan_count = _track_table_scans(
        open_export(spark_at_scale, books.write(tmp_path)), "gl_lines"
    )
    run = close_years(ledger, target, output, "a")
    assert collect_row_counts(run.lines, "sequence", "doc_number") == {(10, SECOND): 8}
    assert get_scan_count() == 1


@pytest.mark.parametrize("stops", [0, 1])
def test_reclose_numbers_reopen_and_close_from_one_scan(
    spark_at_scale, books, target, tmp_path, output, monkeypatch, stops
):
    books.find("years", year_id=Y2018)[0].is_closed = True
    ledger, get_scan_count = _track_table_scans(
        open_export(spark_at_scale, books.write(tmp_path)), "gl_lines"
    )
    for _ in range(stops):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(closing, "_close", lambda *args, **kwargs: 1 / 0)
            reclose_years(ledger, target, output, "a")
    reopen_run, close_run = reclose_years(ledger, target, output, "a")
    lines_df = reopen_run.lines.unionByName(close_run.lines)
    assert collect_row_counts(lines_df, "sequence", "doc_number") == {
        (10, FIRST): 2,
        (11, SECOND): 8,
    }
    assert len(collect_row_counts(lines_df, "line_id")) == 10
    # The second scan reads the lines to reverse.
    assert get_scan_count() == 2 + stops


def test_id_collisions_are_detected_and_resolved_in_one_scan(
    spark_at_scale, books, tmp_path
):
    books.add("staged_lines", book_id=1, line_id=5000, sequence=70)
    export = open_export(spark_at_scale, books.write(tmp_path))
    posted_df = export.gl_lines.filter("sequence = 7").withColumn(
        "staged_line_id", F.expr("bigint(NULL)")
    )
    ledger, get_scan_count = _track_table_scans(export, "gl_lines")
    dispositions_df = resolve_series_dispositions(
        posted_df, ledger, export.gl_lines.filter("false")
    )
    line_ids = [line.line_id for line in books.tables["gl_lines"]]
    expected = ("MOVED", 71, max(line_ids) - min(line_ids) + 1)
    assert collect_row_counts(
        dispositions_df, "fate", "new_sequence", "line_shift.size"
    ) == Counter([expected])
    assert get_scan_count() == 1


@pytest.mark.parametrize("kept", ["true", "false"])
def test_numbering_summary_matches_full_scan_for_malformed_lines(
    spark, books, tmp_path, kept
):
    # Simulate manually entered document numbers on duplicate lines and lines with null keys.
    for sequence, doc_number in enumerate(
        [FIRST, "cshacc-2018-007", "CSHACC-2017", "", None], -2
    ):
        for book_id, key in ((1, sequence), (1, sequence), (1, None), (None, sequence)):
            books.add(
                "gl_lines",
                book_id=book_id,
                line_id=key,
                sequence=key,
                doc_number=doc_number,
            )
    books.add(
        "staged_lines",
        book_id=1,
        line_id=5000,
        sequence=70,
        doc_number="CSHACC-2018-900",
    )
    export = open_export(spark, books.write(tmp_path))
    ledger = export.replace(gl_lines=export.gl_lines.filter(kept))
    summary_df = build_numbering_summary(ledger)
    years_df = ledger.years
    assert collect_row_counts(
        with_counters(years_df, summary_df)
    ) == collect_row_counts(with_counters(years_df, ledger.gl_lines))
    assert collect_row_counts(get_high_water_marks(summary_df)) == collect_row_counts(
        get_high_water_marks(get_reserved_ids(ledger))
    )


def test_note_documents_are_joined_once(
    spark_at_scale, books, target, tmp_path, output
):
    ledger, get_scan_count = _track_table_scans(
        open_export(spark_at_scale, books.write(tmp_path)), "applications"
    )
    close_years(ledger, target, output, "a", notes=True)
    # Amounts and notes each need two scans: one to detect hot keys and one to read the rows.
    assert get_scan_count() == 4


def test_materialized_pages_preserve_notes_for_malformed_documents(
    spark, spark_at_scale, books, tmp_path
):
    # Synthetic bad data: every receivable is duplicated and every payable has a null doc number.
    books.tables["items"] += books.find("items", side="AR")
    for item in books.find("items", side="AP"):
        item.doc_number = None
    data_dir = books.write(tmp_path / "export")

    def collect_notes(session, year_id: int, output_name: str) -> Counter:
        year_df = session.sql(f"SELECT 1 AS book_id, {year_id} AS year_id")
        run = close_years(
            open_export(session, data_dir),
            year_df,
            f"{tmp_path}/{output_name}",
            "a",
            True,
        )
        return collect_row_counts(run.lines, "component", "notes")

    direct_notes = collect_notes(spark, Y2018, "direct")
    assert direct_notes[("AP_OPEN", None)] == 2
    assert collect_notes(spark_at_scale, Y2018, "stored") == direct_notes
    assert not collect_notes(spark_at_scale, -1, "unknown_year")


@pytest.mark.parametrize("unnoted", [[], ["items"]])
def test_reads_only_stored_tables_that_may_have_changed(
    spark, books, tmp_path, output, monkeypatch, unnoted
):
    export = open_export(spark, books.write(tmp_path))
    tables = ["years", "items", "gl_lines", "staged_lines"]
    incomplete_export = export.replace(items=export.items.filter("side = 'AR'"))
    load_ledger(incomplete_export, output, tables)
    for name in unnoted:
        [fingerprint_file] = Path(output).glob(
            f"tables/{name}/*/*/_fingerprints/apopen-*/0"
        )
        fingerprint_file.unlink()
    tables_read = set()
    original_read = LoadedTable.read

    def spy_read(table, *args):
        tables_read.add(Path(table.changes.path).name)
        return original_read(table, *args)

    monkeypatch.setattr(LoadedTable, "read", spy_read)
    load_ledger(incomplete_export, output, tables)
    with pytest.raises(ChangedInputError, match="export of apopen;"):
        load_ledger(export, output, tables)
    assert tables_read == set(unnoted)
    result = refresh_loaded(export, output, "fix")
    assert tables_read == {"items"}
    assert collect_row_counts(result.ledger.items) == collect_row_counts(export.items)


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_stored_fingerprints_match_recomputed_fingerprints(
    request, session, books, tmp_path, output
):
    # Synthetic duplicate and mostly null rows. The applications table is empty.
    for receipt_id in (1, 1, None):
        books.add("receipts", book_id=1, receipt_id=receipt_id)
        books.add("items", book_id=2, side="AP", item_id=receipt_id)
    export = open_export(request.getfixturevalue(session), books.write(tmp_path))
    tables = ["accounts", "items", "applications", "receipts", "gl_lines"]
    load_ledger(
        export.replace(gl_lines=export.gl_lines.filter("sequence = 7")), output, tables
    )
    refresh_loaded(export, output, "rest")
    loaded = LoadedLedger(export.spark, output)
    stored_fingerprints = {}
    for name in tables:
        stored_fingerprints |= loaded.noted_fingerprints(
            name, export.table(name).columns
        )
    assert stored_fingerprints == content_fingerprints(
        {name: loaded.table(name) for name in tables}
    )
    assert not loaded.noted_fingerprints("items", export.items.columns[::-1])
