"""Test that cuts have minimum cost and packed sequences reproduce the documents in order."""

from __future__ import annotations

from itertools import accumulate, combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from cashward.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_min_cost_cuts,
    pack_documents,
)
from tests.llm.corpora import frame, generate_text, with_conflicting_columns

END, PAD = 2, 0
SMALL_RULES = PackingConfig(
    sequence_length=64, sentence_cut_penalty=4, sequences_per_stretch=8
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_cut_cost_matches_exhaustive_search(segments):
    positions = [0, *accumulate(length for length, _ in segments)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in segments)]))

    def compute_cost(cuts) -> float:
        lengths = [end - start for start, end in pairwise(cuts)]
        total = sum(10 - length for length in lengths) + sum(
            penalties[cut] for cut in cuts
        )
        return total if max(lengths) <= 10 else float("inf")

    candidates = (
        inner_cuts
        for size in range(len(segments))
        for inner_cuts in combinations(positions[1:-1], size)
    )
    actual_cuts = find_min_cost_cuts(positions, list(penalties.values()), 10)
    assert (actual_cuts[0], actual_cuts[-1]) == (0, positions[-1])
    assert compute_cost(actual_cuts) == min(
        compute_cost([0, *inner_cuts, positions[-1]]) for inner_cuts in candidates
    )


def test_cost_ties_prefer_longest_last_sequence():
    assert find_min_cost_cuts([0, 4, 6, 12], [0, 0, 0, 0], 10) == [0, 4, 12]


def test_small_corpus_packing_has_minimum_cost(spark, tokenizer, library):
    doc_sentences = [
        [f"{generate_text(1 + (n + i) % 4, (n, i))}." for i in range(3)]
        for n in range(5)
    ]
    penalties, position = {}, 0
    for sentences in doc_sentences:
        for sentence in sentences:
            is_doc_end = sentence is sentences[-1]
            position += len(library.encode(sentence).ids) + is_doc_end
            penalties[position] = 0 if is_doc_end else SMALL_RULES.sentence_cut_penalty

    def compute_cost(ends) -> float:
        fits = all(end - start <= 64 for start, end in pairwise([0, *ends]))
        return sum(64 + penalties[end] for end in ends) if fits else float("inf")

    docs_df = frame(spark, list(enumerate(map(" ".join, doc_sentences))))
    lengths_df = (
        pack_documents(docs_df, tokenizer, END, SMALL_RULES)
        .groupBy("sequence_id")
        .sum("length")
    )
    actual_cuts = list(accumulate(length for _, length in sorted(lengths_df.collect())))
    candidates = (
        inner_cuts
        for size in range(15)
        for inner_cuts in combinations(list(penalties)[:-1], size)
    )
    assert compute_cost(actual_cuts) == min(
        compute_cost([*inner_cuts, position]) for inner_cuts in candidates
    )


def test_sequences_reproduce_documents_in_order(spark, tokenizer, library):
    long_text = " ".join(f"{generate_text(5, seed)}." for seed in range(400))
    docs = [
        (-5, long_text),
        (1, None),
        (2, ""),
        (3, "Twice."),
        (3, "Twice."),
        (4, generate_text(30_000, 4)),
    ]
    docs += [
        (doc_id, generate_text(doc_id % 17, doc_id)) for doc_id in range(5, 80)
    ] + [(None, "Last.")]
    docs_df = with_conflicting_columns(
        frame(spark, docs[::-1]), "ids", "start", "length"
    )
    pieces_df = pack_documents(docs_df, tokenizer, END, SMALL_RULES)
    sequences = assemble_sequences(pieces_df, 64, PAD).orderBy("sequence_id").collect()

    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    for row in sequences:
        assert row.ids[sum(row.lengths) :] == [PAD] * (64 - sum(row.lengths))
        assert len(row.ids) == 64
    expected = [
        token for _, text in docs for token in (*library.encode(text or "").ids, END)
    ]
    assert [
        token for row in sequences for token in row.ids[: sum(row.lengths)]
    ] == expected

    last_token_ids = {
        piece.ids[-1] for piece in pieces_df.filter("doc_id = -5").collect()
    }
    assert last_token_ids == {library.token_to_id(".</w>"), END}
    repacked_df = pack_documents(docs_df.repartition(5), tokenizer, END, SMALL_RULES)
    assert repacked_df.exceptAll(pieces_df).isEmpty()


def test_high_cut_penalty_avoids_splitting_documents(spark, tokenizer):
    docs_df = frame(spark, [(doc_id, "One two three. " * 10) for doc_id in range(12)])
    high_penalty_df = pack_documents(
        docs_df, tokenizer, END, PackingConfig(64, sentence_cut_penalty=1000)
    )
    no_penalty_df = pack_documents(
        docs_df, tokenizer, END, PackingConfig(64, sentence_cut_penalty=0)
    )
    assert sorted(piece.sequence_id for piece in high_penalty_df.collect()) == list(
        range(12)
    )
    assert max(piece.sequence_id for piece in no_penalty_df.collect()) == 7


def test_handles_empty_input(spark, tokenizer):
    assert pack_documents(frame(spark, []), tokenizer, END).collect() == []
