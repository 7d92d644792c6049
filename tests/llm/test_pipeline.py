"""Test that each stage cleans its target records in a synthetic corpus and preserves the rest."""

from __future__ import annotations

from collections import defaultdict

import pytest

import corpus_pipeline
from cashward.llm.frames import store
from cashward.sources.claims import ChangedInputError
from tests.llm.corpora import (
    frame,
    preserves_conflicting_columns,
    lines,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

LONG = generate_text(20_000, "long")
PASSAGE = generate_text(70, "passage")
TWO_LINES = "\n".join(lines(2, "two"))
CLEAN_DOCS = {doc_id: generate_text(120, doc_id) for doc_id in range(20)} | {
    20: LONG,
    21: f"{generate_text(90, 21)} {PASSAGE}",
    22: TWO_LINES,
    23: f"{generate_text(40, 23)}\n{generate_text(8, 23, 'greek')}",
    None: generate_text(50, "unnamed"),
}
UNREADABLE_DOCS = {30: None, 31: "", 32: "404 404", 33: generate_text(60, 33, "greek")}
DUPLICATE_DOCS = {
    40: TWO_LINES,
    41: f"{LONG} kalo",
    42: CLEAN_DOCS[3],
    43: f"{PASSAGE} {generate_text(90, 43)}",
}


def corpus(spark):
    docs = [
        *CLEAN_DOCS.items(),
        (5, CLEAN_DOCS[5]),
        *UNREADABLE_DOCS.items(),
        *DUPLICATE_DOCS.items(),
    ]
    rows = [
        (
            doc_id,
            text,
            "plain" if doc_id in range(10) else None,
            None,
            text and len(text) or None,
        )
        for doc_id, text in docs
    ]
    return frame(spark, rows, DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def results(spark) -> dict[str, list]:
    docs_df = with_conflicting_columns(corpus(spark), "score", "n_removed", "lang_pred")
    rows_by_stage = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, "unused"))
        assert docs_df.dtypes == input_dtypes
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage | {
        "packing": corpus_pipeline.pack_sequences(spark, docs_df, "unused").collect()
    }


@pytest.mark.parametrize(
    ("stage", "left"),
    [
        ("language_id", [5, 40, 41, 42, 43]),
        ("line_dedup", [5, 41, 42, 43]),
        ("simhash_near_dedup", [43]),
        ("substring_dedup", [43]),
    ],
)
def test_each_stage_drops_only_its_target_documents(results, stage, left):
    rows = results[stage]
    assert sorted((row.doc_id for row in rows), key=str) == sorted(
        [*CLEAN_DOCS, *left], key=str
    )
    assert all(row.text == CLEAN_DOCS.get(row.doc_id, row.text) for row in rows)
    assert all((row.lang, row.n_chars) == ("plain", len(row.text)) for row in rows)
    assert all((row.score, row.n_removed) == ("score", "n_removed") for row in rows)
    assert preserves_conflicting_columns(rows)


def test_packs_all_remaining_documents_regardless_of_extra_columns(results):
    assert {piece.doc_id for piece in results["packing"]} == {*CLEAN_DOCS, 43}


def test_failed_run_resumes_and_packs_remaining_documents(
    spark, tmp_path, library, monkeypatch
):
    corpus(spark).write.parquet(str(tmp_path / "documents.parquet"))
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, lambda *_: 1 / 0) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "output"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "output"))

    tokens_by_doc = defaultdict(list)
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        tokens_by_doc[piece.doc_id] += piece.ids
    expected_docs = CLEAN_DOCS | {43: generate_text(90, 43)}
    assert tokens_by_doc == {
        doc_id: [*library.encode(text).ids, 2] for doc_id, text in expected_docs.items()
    }

    corrected_df = corpus(spark).replace("404 404", "403 403")
    corrected_df.write.parquet(str(tmp_path / "corrected" / "documents.parquet"))
    with pytest.raises(ChangedInputError, match="documents"):
        corpus_pipeline.run(
            spark, str(tmp_path / "corrected"), str(tmp_path / "output")
        )


def test_unlabelled_corpus_keeps_all_texts_with_letters(spark):
    docs_df = frame(
        spark, [(1, "word", None, None, 4), (2, "42", None, None, 2)], DOCUMENT_SCHEMA
    )
    assert corpus_pipeline.keep_known_languages(
        spark, docs_df, "unused"
    ).collect() == docs_df.take(1)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_empty_input(spark, stage):
    assert stage(spark, frame(spark, [], DOCUMENT_SCHEMA), "unused").collect() == []
