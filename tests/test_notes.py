"""Tests for pagination, size limits and parsing of long audit notes."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cashward import (
    LedgerStore,
    close_years,
    hand_back,
    open_export,
    posted_note_pages,
    posted_oversized_notes,
    set_aside_notes,
)
from cashward.jobs.long_notes import OversizedNoteWarning
from cashward.operators import notes, queries
from cashward.plans.sizing import INLINE_NOTE_BYTES
from tests.support.compare import collect_row_counts
from tests.support.example import Y2018, example_books

ITEM_IDS = range(-3000, 9000)
IS_AR_2018 = f"year_id = {Y2018} AND component = 'AR_OPEN'"


@pytest.fixture(scope="module")
def long_year(tmp_path_factory):
    books = example_books(1, 2)
    books.remove("items", book_id=1)
    for item_id in reversed(ITEM_IDS):
        invoice = {
            "item_id": item_id,
            "doc_type": "I",
            "doc_number": str(item_id),
            "is_open": True,
        }
        dates = {"doc_date": "2018-05-01", "dist_date": "2018-05-01"}
        books.add(
            "items",
            book_id=1,
            side="AR",
            **invoice,
            **dates,
            amount=item_id,
            paid="0.25",
        )
    return books.write(tmp_path_factory.mktemp("long_year"))


def test_bounded_pages_concatenate_to_full_text(spark, long_year):
    [full_note] = (
        queries.open_item_notes(spark, long_year).filter("book_id = 1").collect()
    )
    pages = (
        queries.audit_note_pages(spark, long_year)
        .filter("book_id = 1")
        .sort("page")
        .collect()
    )
    assert [page.line_count for page in pages] == [3000, 4096, 4096, 808]
    assert full_note.details.endswith("-\n" + "".join(page.text for page in pages))


def test_parsing_note_returns_documents_in_order(spark, long_year):
    note_df = queries.open_item_notes(spark, long_year).filter("book_id = 1")
    posted_df = note_df.selectExpr(
        "book_id", "1 AS line_id", "'CSHACC-2018-001' AS doc_number", "details AS notes"
    )
    parsed_df = (
        notes.parse_posted_note_details(posted_df)
        .orderBy("position")
        .select("document", "amount")
    )
    assert parsed_df.collect() == [
        (f"I-{item_id}", item_id - Decimal("0.25")) for item_id in ITEM_IDS
    ]


def test_very_large_note_is_posted_without_truncation(spark, long_year, output):
    export = open_export(spark, long_year)
    padded_doc_number = F.expr(
        "if(book_id = 1, rpad(doc_number, 24000, sha(doc_number)), doc_number)"
    )
    ledger = export.replace(
        items=export.items.withColumn("doc_number", padded_doc_number)
    )
    run = close_years(
        ledger, ledger.years.filter(f"year_id = {Y2018}"), output, "a", notes=True
    )
    assert run.oversized_notes.isEmpty()
    lines_df = run.lines.filter("book_id = 1 AND octet_length(notes) > 12000 * 24000")
    assert collect_row_counts(lines_df, "endswith(notes, ' / 8,998.75\\n')") == {
        (True,): 2
    }


def _session_with_note_limit(spark, note_bytes: int):
    session = spark.newSession()
    session.conf.set(INLINE_NOTE_BYTES, str(note_bytes))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def _read_part_files(directory: str) -> str:
    parts = sorted(Path(directory.removeprefix("file:")).rglob("part-*.txt"))
    assert len(parts) > 1
    return b"".join(part.read_bytes() for part in parts).decode()


def test_note_is_inline_at_limit_and_offloaded_above_it(spark, long_year, output):
    inline_df = queries.open_item_notes(spark, long_year)
    text = inline_df.filter("book_id = 1").first().details
    at_limit_df = queries.open_item_notes(
        _session_with_note_limit(spark, len(text)), long_year
    )
    assert (
        collect_row_counts(at_limit_df) == collect_row_counts(inline_df)
        and set_aside_notes(at_limit_df) is None
    )

    low_limit_session = _session_with_note_limit(spark, len(text) - 1)
    with pytest.warns(OversizedNoteWarning, match=output):
        over_limit_df = queries.open_item_notes(
            low_limit_session, long_year, output=output
        )
    assert collect_row_counts(
        over_limit_df.filter("book_id = 2")
    ) == collect_row_counts(inline_df.filter("book_id = 2"))
    assert collect_row_counts(over_limit_df.drop("details")) == collect_row_counts(
        inline_df.drop("details")
    )
    offloaded = set_aside_notes(over_limit_df)
    expected = {(1, Y2018, "AR_OPEN", len(text), 12000, 4): 1}
    assert (
        collect_row_counts(offloaded.notes) == expected and offloaded.pages.count() == 4
    )
    assert _read_part_files(offloaded.texts) == text
    predicted_df = queries.audit_note_sizes(low_limit_session, long_year).filter(
        "is_oversized"
    )
    assert collect_row_counts(predicted_df.drop("is_oversized")) == expected


def test_oversized_settlement_notes_are_offloaded(spark, messy_dir):
    inline_notes = queries.settlement_notes(spark, messy_dir).collect()
    longest_note = max(
        inline_notes, key=lambda note: len((note.details or "").encode())
    )
    with pytest.warns(OversizedNoteWarning):
        low_limit_session = _session_with_note_limit(
            spark, len(longest_note.details.encode()) - 1
        )
        over_limit_df = queries.settlement_notes(low_limit_session, messy_dir)
    assert set(inline_notes) - set(over_limit_df.collect()) == {longest_note}
    assert (
        _read_part_files(set_aside_notes(over_limit_df).texts) == longest_note.details
    )


def test_oversized_note_is_recorded_without_blocking_any_book(
    spark, long_year, tmp_path, output
):
    ledger = open_export(_session_with_note_limit(spark, 100_000), long_year)
    targets_df = ledger.years.filter(f"year_id = {Y2018}")
    for _ in range(2):
        run = close_years(ledger, targets_df, output, "a", notes=True)
        outcomes_df = run.outcomes.select(
            "book_id", "status", "closed_after", "oversized_notes"
        )
        assert sorted(outcomes_df.collect()) == [
            (1, "CREATED", 1, ["AR_OPEN"]),
            (2, "CREATED", 1, []),
        ]

    inline_df = queries.open_item_notes(spark, long_year)
    store = LedgerStore(ledger, output)
    texts = dict(inline_df.filter(IS_AR_2018).select("book_id", "details").collect())
    recorded = collect_row_counts(
        posted_oversized_notes(store), "book_id", "sequence", "note_bytes"
    )
    assert recorded == {(1, 1, len(texts[1])): 1}
    posted_notes = dict(
        run.lines.filter("line_no = 1").select("book_id", "notes").collect()
    )
    assert posted_notes[2].endswith(texts[2])
    assert "12000 lines" in posted_notes[1] and "read the note pages" in posted_notes[1]
    pages_df = posted_note_pages(store).filter(f"book_id = 1 AND {IS_AR_2018}")
    assert texts[1].endswith(
        "-\n" + "".join(page.text for page in pages_df.orderBy("page").collect())
    )

    delivery = hand_back(ledger, output, "a", str(tmp_path / "inbox"))
    assert _read_part_files(f"{delivery.folder}/notes/book_id=1/sequence=1") == texts[1]
    assert (
        close_years(ledger, None, output, "b")
        .outcomes.filter("status = 'CREATED'")
        .count()
        == 1
    )
