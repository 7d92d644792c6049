"""Suffix array deduplication matches brute-force window counting, regardless of how the index is batched."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from cashward.llm import suffix_dedup
from cashward.llm.suffix_arrays import SuffixSampler
from cashward.llm.suffix_dedup import remove_indexed_repeats, remove_repeated_bytes
from cashward.llm.suffix_index import SuffixIndex
from cashward.sources.claims import ReuseError
from tests.llm import brute_force
from tests.llm.corpora import (
    frame,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support.faults import losing_shuffle_output


def assert_matches_brute_force(result, docs, min_bytes):
    rows = result.collect()
    expected = brute_force.deduplicate_byte_windows(
        [text for _, text in docs], min_bytes
    )
    assert Counter(
        (row.doc_id, row.text, bytes(row.kept), *map(tuple, row.removed_spans))
        for row in rows
    ) == Counter(
        (*doc, retained, *spans) for doc, (retained, spans) in zip(docs, expected)
    )
    for row in rows:
        assert (
            row.n_bytes
            == len((row.text or "").encode())
            == row.n_removed + len(row.kept)
        )
    return rows


@pytest.mark.parametrize("min_bytes, batches", [(1, 1), (13, 2), (18, 3)])
def test_matches_brute_force_on_random_two_letter_alphabet(spark, min_bytes, batches):
    rng = Random(min_bytes)
    lengths = rng.choices([0, 12, 40, 300], k=40)
    docs = [
        (n, "".join(rng.choices("ab", k=length))) for n, length in enumerate(lengths)
    ]
    result = remove_repeated_bytes(frame(spark, docs), min_bytes, batches)
    assert_matches_brute_force(result, docs, min_bytes)


def test_removes_all_copies_of_200_byte_repeats_but_not_199(spark):
    docs = []
    for doc_id in range(80):
        passage = generate_text(60, doc_id)[: 199 + doc_id % 2]
        docs.append((doc_id, f"{generate_text(doc_id, 'a' * doc_id)}<{passage}>"))
        docs.append((doc_id + 1000, f"[{passage}]{generate_text(20, -doc_id - 1)}"))
    rows = assert_matches_brute_force(
        remove_repeated_bytes(frame(spark, docs)), docs, 200
    )
    assert Counter(row.n_removed for row in rows) == {0: 80, 200: 80}


def test_common_passage_boundaries_are_compared_at_decreasing_widths(
    spark_at_scale, monkeypatch
):
    widths = []
    original_narrowed = suffix_dedup._narrowed

    def spy_narrowed(pieces, window, width):
        widths.append(width)
        return original_narrowed(pieces, window, width)

    monkeypatch.setattr(suffix_dedup, "_narrowed", spy_narrowed)
    short = generate_text(20, "short")
    long = generate_text(50, "long")
    docs = [
        (n, f"{generate_text(15, n % 50)}{short}{generate_text(15, n % 70)}{long}{n}")
        for n in range(120)
    ]
    assert_matches_brute_force(
        remove_repeated_bytes(frame(spark_at_scale, docs), 200, 2), docs, 200
    )
    assert widths == [12, 1]


def test_index_levels_merge_in_powers_of_two_and_persist_on_reopen(spark, output):
    docs = [
        (
            n,
            f"{generate_text(60, n)[:300]}|{generate_text(60, ('shared', n % 5))[:250]}",
        )
        for n in range(7)
    ]
    index = SuffixIndex(spark, output)
    batches_per_level = []
    for doc in docs:
        index.add(frame(spark, [doc]), f"day.{doc[0]}")
        batches_per_level.append(
            [level.part.version - level.first_batch + 1 for level in index.levels]
        )
    assert batches_per_level == [[1], [2], [2, 1], [4], [4, 1], [4, 2], [4, 2, 1]]

    reopened = SuffixIndex(spark, output)
    reopened.add(frame(spark, docs[3:4]), "day.3")
    assert [level[1:] for level in reopened.levels] == [
        level[1:] for level in index.levels
    ]
    rows = assert_matches_brute_force(
        remove_indexed_repeats(frame(spark, docs), reopened), docs, 200
    )
    assert {row.doc_id for row in rows if row.n_removed} == {0, 1, 5, 6}
    with pytest.raises(ReuseError, match="another length"):
        SuffixIndex(spark, output, min_bytes=100)


def test_suffix_sampling_is_shift_invariant_and_sparse():
    sampler = SuffixSampler(200)
    passage = generate_text(20_000, "passage").encode()

    def sample_positions(offset: int) -> np.ndarray:
        data = np.frombuffer(b"?" * offset + passage, np.uint8)
        is_window_start = np.arange(len(data)) <= len(data) - 200
        parts = [
            s.position.repeat(s.end - s.start)
            for s in sampler.samples(data, is_window_start)
        ]
        return np.concatenate(parts)[offset:] - offset

    assert (sample_positions(0) == sample_positions(777)).all()
    assert len(set(sample_positions(0))) < len(passage) / 70


def test_handles_edge_case_rows(spark):
    passage = generate_text(40, "passage")
    other = generate_text(40, "other")
    long_text = generate_text(30_000, "long")
    docs = [
        (None, f"é{passage}"),
        (None, other),
        (0, f"©{passage}"),
        (1, None),
        (2, ""),
    ]
    docs += [(3, generate_text(40, "twice"))] * 2 + [(4, "short")] * 2
    docs += [
        (5, generate_text(40, 5)),
        (5, other[:150]),
        (6, other[150:]),
        (7, f"{generate_text(40, 7)}|" * 2),
    ]
    docs += [
        (8, long_text),
        (9, f"new {long_text[60_000:150_000]} end"),
        (10, "a" * 200),
    ]
    docs += [
        (11, "b" * 201),
        (-(2**63), "\0" * 100_000),
        (2**63 - 1, "ha " * 30_000 + "!"),
    ]
    df = with_conflicting_columns(frame(spark, docs), "doc", "suspect", "n_bytes").drop(
        "kept"
    )
    rows = assert_matches_brute_force(remove_repeated_bytes(df, batches=2), docs, 200)
    assert preserves_conflicting_columns(
        [row.asDict() | {"kept": "kept"} for row in rows]
    )
    assert {(row.doc, row.suspect) for row in rows} == {("doc", "suspect")}
    assert [bytes(row.kept) for row in rows if row.doc_id == 0] == ["©".encode()[:1]]


def test_recovers_from_lost_shuffle_output(spark):
    docs = [
        (n, f"{generate_text(40, n % 25)}{generate_text(9, -n)}") for n in range(40)
    ]
    with losing_shuffle_output(spark, times=8, every_seconds=0.5):
        result = remove_repeated_bytes(frame(spark, docs).repartition(4), batches=2)
        assert_matches_brute_force(result, docs, 200)


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(frame(spark, []), batches=2).collect() == []
