"""Anchor-based deduplication finds exactly the same repeated passages as comparing all windows."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from cashward.llm.substrings import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    frame,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)


def assert_matches_brute_force(df, docs, min_words):
    rows = remove_repeated_passages(df, min_words).collect()
    expected = Counter(
        (
            doc_id,
            tuple(retained),
            len(words := brute_force.split_words(text)),
            len(words) - len(retained),
        )
        for (doc_id, text), retained in zip(
            docs, brute_force.deduplicate_word_windows(docs, min_words)
        )
    )
    assert expected == Counter(
        (
            row.doc_id,
            tuple(brute_force.split_words(row.text)),
            row.n_words,
            row.n_removed,
        )
        for row in rows
    )
    return rows


@pytest.mark.parametrize("min_words", [1, 2, 9, 12])
def test_matches_brute_force_on_random_two_word_vocabulary(spark, min_words):
    rng = Random(min_words)
    docs = [
        (doc_id, " ".join(rng.choices("ab", k=rng.choice([0, 8, 30, 300]))))
        for doc_id in rng.sample(range(-50, 50), 40)
    ]
    assert_matches_brute_force(frame(spark, docs), docs, min_words)


def test_removes_50_word_repeats_but_not_49_at_every_alignment(spark):
    docs = []
    for offset in range(26):
        for length in (49, 50):
            passage = generate_text(length, (offset, length))
            doc_id = len(docs)
            docs.append(
                (doc_id, f"{generate_text(240 + offset, doc_id)} x {passage} x")
            )
            docs.append(
                (doc_id + 1000, f"y {passage} y {generate_text(30, doc_id + 1000)}")
            )
    docs.sort()
    rows = assert_matches_brute_force(frame(spark, docs), docs, 50)
    assert Counter(row.n_removed for row in rows) == {0: 78, 50: 26}


def test_common_phrase_is_extended_against_source_with_matching_context(spark_at_scale):
    phrase = generate_text(40, "common")
    docs = [
        (
            n,
            f"{generate_text(20 + n % 9, n)} {phrase} {generate_text(15, n % 100)} end{n}",
        )
        for n in range(120)
    ]
    docs += [(n, generate_text(80, "copied")) for n in range(120, 180)]
    rows = assert_matches_brute_force(frame(spark_at_scale, docs), docs, 50)
    assert sum(row.n_removed > 0 for row in rows) == 20 + 59


def test_preserves_whitespace_and_reports_removed_spans(spark):
    docs = [(1, "a b c"), (2, " x\ty\na  b\nc z\n\nw a b c\n")]
    row = remove_repeated_passages(frame(spark, docs), 3).filter("doc_id = 2").first()
    assert (row.text, row.removed_spans) == (" x\ty\nz\n\nw", [(2, 5), (7, 10)])


def test_handles_edge_case_rows(either_plan):
    passage = generate_text(60, "passage")
    other = generate_text(60, "other")
    long_text = generate_text(60_000, "long")
    docs = [
        (None, passage),
        (None, other),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, passage),
    ]
    docs += [
        (4, passage),
        (5, other),
        (5, f"é é {passage}"),
        (5, "short"),
        (6, other.upper()),
    ]
    docs += [(7, other), (8, long_text), (9, f"new {long_text}")]
    docs += [(10, "ha " * 3000), (2**63 - 1, "ha " * 2000)]
    df = with_conflicting_columns(frame(either_plan, docs), "n_words")
    rows = assert_matches_brute_force(df, docs, 50)
    assert preserves_conflicting_columns(rows)
    assert {row[:2] for row in rows} >= set(docs[:6])


def test_handles_empty_input(spark):
    assert remove_repeated_passages(frame(spark, [])).collect() == []
