"""Test that the transducer is minimal and encoding matches ``tokenizers`` with any lexicon."""

from __future__ import annotations

import json
import re
from collections import Counter
from os.path import commonprefix
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cashward.llm.arrays import RaggedArray
from cashward.llm.bpe import BpeTokenizer
from cashward.llm.transducer import Transducer
from cashward.llm.vocabulary import PLAIN_CHARACTERS, Vocabulary
from tests.llm.conftest import tokenizer_path
from tests.llm.corpora import (
    frame,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

# Synthetic inputs designed to expose tokenizer bugs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "It's 12.5% WE'LL say: don't!'s ''re",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|≯",
    "ΟΔΟΣ İstanbul ẞ ǅ é ́a Å",
    "no break em\u0085next\x1cfile\x00null﻿mark",
    "日本語のテキスト。한국어 한 👩‍👩‍👧 ½ ٣",
    "a" * 1001,
    "ab" * 19 + " " + "ab" * 20 + " " + "ab" * 21,
    generate_text(20_000, "unbroken").replace(" ", ""),
    generate_text(60_000, "long"),
]

lexicons = st.dictionaries(
    st.text("abé", min_size=1, max_size=5).map(str.encode),
    st.lists(st.integers(0, 2), max_size=3),
)


def make_ragged(values) -> RaggedArray:
    return RaggedArray.of_bytes(pa.array(values, pa.binary()))


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(Path(tokenizer_path()).read_bytes())


def encode(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    words = vocabulary.split(make_ragged(texts))
    return (
        words.expand(vocabulary.merge(RaggedArray.of_bytes(words.distinct)))
        .to_lists()
        .to_pylist()
    )


@settings(deadline=None, database=None)
@given(lexicons, st.lists(st.text("abéz", max_size=6).map(str.encode)))
def test_transducer_accepts_exactly_the_lexicon_words(lexicon, extra_words):
    queries = [*extra_words, *lexicon]
    is_known, ids = Transducer.compile(lexicon).look_up(make_ragged(queries))
    assert is_known.tolist() == [word in lexicon for word in queries]
    assert ids.to_lists().to_pylist() == [
        lexicon[word] for word in queries if word in lexicon
    ]


@settings(deadline=None, database=None)
@given(lexicons)
def test_transducer_has_minimal_state_count(lexicon):
    residuals = set()
    for prefix in {word[:end] for word in lexicon for end in range(len(word) + 1)}:
        completions = [word for word in lexicon if word.startswith(prefix)]
        ids_by_suffix = {word[len(prefix) :]: lexicon[word] for word in completions}
        common_length = len(commonprefix(list(ids_by_suffix.values())))
        residuals.add(
            frozenset(
                (suffix, tuple(ids[common_length:]))
                for suffix, ids in ids_by_suffix.items()
            )
        )
    assert Transducer.compile(lexicon).state_count == len(residuals) + 1


def test_memory_mapped_lexicon_is_zero_copy(tmp_path):
    lexicon = {
        word.encode(): [i] for i, word in enumerate(generate_text(5000, 1).split())
    }
    (tmp_path / "lexicon").write_bytes(Transducer.compile(lexicon).to_bytes())
    allocated_before = pa.total_allocated_bytes()
    mapped = Transducer.map_file(str(tmp_path / "lexicon"))
    assert (
        pa.total_allocated_bytes() <= allocated_before
        and not mapped.targets.flags.owndata
    )
    assert mapped.look_up(make_ragged(lexicon))[1].to_lists().to_pylist() == list(
        lexicon.values()
    )


def test_plain_character_splitting_matches_reference(vocabulary, library):
    plain_chars = re.findall(f"[{PLAIN_CHARACTERS}]", "".join(map(chr, range(0xD800))))
    texts = [f"e{char}{char}1{char}!" for char in plain_chars]
    assert encode(vocabulary, texts) == [
        encoding.ids for encoding in library.encode_batch(texts)
    ]


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(st.text() | st.text("aA's t1\ńΣ<|>é"), max_size=5))
def test_arbitrary_text_encoding_matches_reference(vocabulary, library, texts):
    assert encode(vocabulary, texts) == [library.encode(text).ids for text in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_texts_match_reference_with_partial_lexicon(spark, name):
    reference = Tokenizer.from_file(tokenizer_path(name))
    docs_df = with_conflicting_columns(
        frame(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), "word"
    )
    tokenizer = BpeTokenizer.load(spark, tokenizer_path(name)).with_lexicon(
        docs_df, size=500
    )
    encoded_df = docs_df.withColumn("ids", tokenizer.encode(F.col("text")))
    rows = encoded_df.withColumn("decoded", tokenizer.decode(F.col("ids"))).collect()

    assert tokenizer.lexicon.state_count > 1
    assert Counter(row.text for row in rows) == Counter(EDGE_CASE_TEXTS * 2)
    assert preserves_conflicting_columns(rows)
    for row in rows:
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == reference.decode(row.ids, skip_special_tokens=False)
        assert name.startswith("word") or row.decoded == (row.text or "")


def test_lexicon_selects_most_frequent_words_and_breaks_ties_by_byte_order(
    spark, tokenizer
):
    docs_df = frame(
        spark, [(1, "Zebra zebra, pear"), (2, "ZEBRA apple"), (3, "pear apple fig")]
    )
    lexicon = tokenizer.with_lexicon(docs_df, size=2).lexicon
    is_known, _ = lexicon.look_up(make_ragged(["zebra", "apple", "pear", "fig"]))
    assert is_known.tolist() == [True, True, False, False]


def test_decode_skips_null_and_unknown_ids(spark, tokenizer, library):
    ids_df = frame(
        spark, [(None,), ([],), ([320, None, 10**6, -1, 49407],)], "ids array<int>"
    )
    decoded = [
        text for (text,) in ids_df.select(tokenizer.decode(F.col("ids"))).collect()
    ]
    assert decoded == ["", "", library.decode([320, 49407], skip_special_tokens=False)]


def test_handles_empty_input(spark, tokenizer):
    docs_df = frame(spark, [])
    assert (
        docs_df.select(
            tokenizer.with_lexicon(docs_df).round_trip(F.col("text"))
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(Path(tokenizer_path()).read_bytes())
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary(json.dumps(spec).encode())
