"""Test Viterbi optimality and language span detection on synthetic mixed-language texts."""

from __future__ import annotations

from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cashward.llm.arrays import lengths_to_offsets
from cashward.llm.language import LanguageModel, identify_languages
from cashward.llm.spelling import extract_word_features
from cashward.llm.viterbi import decode_labels
from tests.llm.corpora import (
    frame,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"
LANGUAGE_MIX = ("plain", "plain", "harsh", "harsh", "cyrillic")


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    doc_counts = {"plain": 6, "harsh": 3, "cyrillic": 2}
    rows = [
        (lang, generate_text(200, n, lang))
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [
        (None, generate_text(200, 0, "greek")),
        ("empty", None),
        ("digits", "123"),
        rows[0],
    ]
    rows += [("und", generate_text(200, 1, "greek"))]
    return LanguageModel.fit(
        with_conflicting_columns(frame(spark, rows, LABELLED_SCHEMA))
    )


def identify(spark, model, texts, **options):
    docs_df = frame(spark, list(enumerate(texts)))
    return identify_languages(docs_df, model, **options).orderBy("doc_id").collect()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(*[st.integers(-6, 0)] * 3), max_size=6),
        min_size=1,
        max_size=3,
    ),
    st.integers(0, 4),
)
def test_viterbi_finds_highest_scoring_labelling(sequences, penalty):
    def score_labelling(items, labels) -> int:
        num_switches = sum(prev != curr for prev, curr in pairwise(labels))
        emission_score = sum(
            item[label] for item, label in zip(items, labels, strict=True)
        )
        return emission_score - penalty * num_switches

    scores = np.array(
        [item for items in sequences for item in items], np.float32
    ).reshape(-1, 3)
    offsets = lengths_to_offsets([len(items) for items in sequences])
    decoded = np.split(decode_labels(scores.T, offsets, penalty), offsets[1:-1])
    for items, labels in zip(sequences, decoded):
        candidates = product(range(3), repeat=len(items))
        assert score_labelling(items, labels) == max(
            score_labelling(items, candidate) for candidate in candidates
        )


def test_viterbi_ties_prefer_no_switch_then_first_label():
    scores = np.array([[0, -3, 0], [-2, 0, 0]], np.float32)
    assert decode_labels(scores, np.array([0, 2, 3]), penalty=2).tolist() == [1, 1, 0]


def test_fit_uses_only_labelled_texts_with_letters(model):
    assert model.languages == ("plain", "harsh", "cyrillic")


def test_fit_supports_300_languages_given_enough_memory(spark):
    texts = [f"{''.join(letters)} " * 3 for letters in product("abcdefg", repeat=3)][
        :300
    ]
    labelled_df = frame(spark, [(text[:3], text) for text in texts], LABELLED_SCHEMA)
    with pytest.raises(ValueError, match=f"max_bytes={300 << 19}"):
        LanguageModel.fit(labelled_df, max_bytes=1 << 20)
    rows = identify(spark, LanguageModel.fit(labelled_df), texts)
    assert [row.lang_pred for row in rows] == [text[:3] for text in texts]


def test_script_change_is_a_word_boundary(spark):
    han = "山水天地人日月"
    model = LanguageModel.fit(
        frame(
            spark, [("han", han * 9), ("plain", generate_text(99, 1))], LABELLED_SCHEMA
        )
    )
    mixed, mostly_latin = identify(
        spark, model, [f"{han}kalominu{han}", "kalo" * 6 + han[0]]
    )
    assert mixed.spans == [(0, 7, "han"), (7, 15, "plain"), (15, 22, "han")]
    assert (mostly_latin.lang_pred, mostly_latin.score) == (
        "plain",
        pytest.approx(24 / 25),
    )


def test_spans_match_language_segments_of_mixed_text(spark, model):
    parts = [
        ("harsh", generate_text(15, 7, "harsh")),
        ("plain", generate_text(60, 7)),
        ("cyrillic", "Дане"),
    ]
    text = "😀 12 " + "\n".join(part for _, part in parts)
    [row] = identify(spark, model, [text])
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == parts
    letter_counts = [sum(map(str.isalpha, part)) for _, part in parts]
    assert (row.lang_pred, row.score) == (
        "plain",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )


def test_short_text_labels_match_exhaustive_search(spark, model):
    rng = Random(1)
    word_lists = [
        [
            generate_text(1, (n, i), language)
            for i, language in enumerate(rng.choices(LANGUAGE_MIX, k=7))
        ]
        for n in range(30)
    ]
    rows = identify(spark, model, list(map(" ".join, word_lists)), switch_penalty=12)
    for words, row in zip(word_lists, rows):
        scores = model.score(extract_word_features(pa.array(words)))

        def score_labelling(labels) -> float:
            num_switches = sum(prev != curr for prev, curr in pairwise(labels))
            return scores[labels, range(7)].sum() - 12 * num_switches

        best_labels = max(product(range(3), repeat=7), key=score_labelling)
        actual = [
            span.lang
            for span in row.spans
            for _ in row.text[span.start : span.end].split()
        ]
        assert actual == [model.languages[label] for label in best_labels]


def test_switch_penalty_controls_whether_loanword_gets_a_span(spark, model):
    texts = [f"{generate_text(20, 1)} zchgrx {generate_text(20, 2)}"]
    [[high_penalty_row], [low_penalty_row]] = (
        identify(spark, model, texts, switch_penalty=penalty) for penalty in (50, 1)
    )
    assert (len(high_penalty_row.spans), len(low_penalty_row.spans)) == (1, 3)


def test_falls_back_to_script_for_unseen_letters(spark, model):
    unseen_letters, unknown_script = identify(
        spark, model, ["щэф цъх", generate_text(10, 1, "greek")]
    )
    assert (unseen_letters.lang_pred, unseen_letters.score) == ("cyrillic", 1)
    assert (unknown_script.lang_pred, unknown_script.score) == ("plain", 0)


def test_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "12 + 34 ²",
        "ŧ",
        generate_text(150_000, 1, "harsh").upper(),
        "kalo",
        "kalo",
    ]
    docs_df = with_conflicting_columns(
        frame(spark, [(None, text) for text in texts]), "score"
    )
    result_df = identify_languages(docs_df.withColumnRenamed("spans", "SPANS"), model)
    rows = result_df.selectExpr(
        "* EXCEPT (spans)", "size(spans) AS n", "'spans' AS spans"
    ).collect()
    assert [(row.lang_pred, round(row.score, 2), row.n) for row in rows] == [
        *[("und", 0, 0)] * 3,
        ("plain", 0.5, 1),
        ("harsh", 1, 1),
        *[("plain", 1, 1)] * 2,
    ]
    assert preserves_conflicting_columns(rows)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify(spark, model, []) == []
    [row] = identify(
        spark, LanguageModel.fit(frame(spark, [], LABELLED_SCHEMA)), ["kalo"]
    )
    assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
