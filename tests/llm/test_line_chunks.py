"""Test that chunk boundaries are shift-resistant and only previously seen chunks are removed."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from cashward.llm.line_chunks import chunk_lines, remove_repeated_chunks
from tests.llm import brute_force
from tests.llm.corpora import (
    frame,
    preserves_conflicting_columns,
    lines,
    with_conflicting_columns,
)


def split_into_chunks(
    text_lines: list[str], horizon: int = 1
) -> list[tuple[int, int, tuple[str, ...]]]:
    spans = chunk_lines([line.encode() for line in text_lines], horizon)
    return [(start, end, tuple(text_lines[start:end])) for start, end in spans]


@pytest.mark.parametrize("horizon", [1, 3])
def test_insertion_changes_only_adjacent_chunks(horizon):
    original = lines(600, "original")
    before = [chunk for *_, chunk in split_into_chunks(original, horizon)]
    after = {
        chunk
        for *_, chunk in split_into_chunks(["A new first line.", *original], horizon)
    }
    assert [line for chunk in before for line in chunk] == original
    assert min(map(len, before)) > horizon
    assert len(before) == pytest.approx(600 / (2 * horizon + 1), rel=0.15)
    assert after.issuperset(before[2:])


@pytest.mark.parametrize(
    "digest_bits", [63, 4], ids=["wide hashes", "colliding hashes"]
)
def test_deduplication_matches_sequential_reference(spark_at_scale, digest_bits):
    rng, boilerplate = Random(3), lines(9, "notice")
    docs = []
    for doc_id in range(90):
        doc_lines = lines(rng.randint(0, 12), doc_id % 70)
        if doc_id % 3 == 0:
            position = rng.randint(0, len(doc_lines))
            doc_lines[position:position] = boilerplate * rng.randint(1, 2)
        docs.append((doc_id, "\n".join(doc_lines)))
    cleaned_df = remove_repeated_chunks(
        frame(spark_at_scale, docs), digest_bits=digest_bits
    )
    expected = brute_force.deduplicate_chunks(docs)
    assert dict(cleaned_df.select("doc_id", "text").collect()) == expected != dict(docs)


@pytest.mark.parametrize(
    ("count", "horizon", "sizes"),
    [(3, 1, [3]), (6, 1, [2, 2, 2]), (7, 1, [2, 2, 3]), (13, 3, [4, 4, 5])],
)
def test_splits_identical_lines_into_minimum_size_chunks(count, horizon, sizes):
    assert [
        len(chunk) for *_, chunk in split_into_chunks(["echo"] * count, horizon)
    ] == sizes


def test_deduplicates_runs_of_identical_lines_of_any_length(spark):
    docs = [(count, "\n".join(["echo"] * count)) for count in (6, 7, 40, 181)]
    cleaned_df = remove_repeated_chunks(frame(spark, docs))
    assert sorted(cleaned_df.select("doc_id", "text", "n_removed").collect()) == [
        (6, "echo\necho", 4),
        (7, "echo\necho\necho", 4),
        (40, "", 40),
        (181, "", 181),
    ]


def test_handles_edge_case_rows(either_plan):
    short_text = "é one\r\n\ntwo"
    long_text = "\n".join(lines(40_000, "long"))
    cases = [
        ((1, short_text), (short_text, 3, 0)),
        ((1, short_text), (short_text, 3, 0)),
        ((2, f"{short_text}\n"), ("", 4, 3)),
        ((None, short_text), ("", 3, 3)),
        ((3, None), (None, 0, 0)),
        ((4, ""), ("", 0, 0)),
        ((5, "two"), ("two", 1, 0)),
        ((5, "\n \ntwo\n\n"), ("\n \ntwo\n\n", 5, 0)),
        ((6, "\n \ntwo\n\n"), ("\n \ntwo\n\n", 5, 0)),
        ((7, long_text), (long_text, 40_000, 0)),
        ((8, long_text), ("", 40_000, 40_000)),
    ]
    docs_df = with_conflicting_columns(
        frame(either_plan, [row for row, _ in cases]), "n_removed"
    )
    rows = remove_repeated_chunks(docs_df).collect()
    expected = Counter((doc_id, *result) for (doc_id, _), result in cases)
    assert (
        Counter((row.doc_id, row.text, row.n_lines, row.n_removed) for row in rows)
        == expected
    )
    assert preserves_conflicting_columns(rows)


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(frame(spark, [])).collect() == []
