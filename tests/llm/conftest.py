"""Fixtures for the corpus operators."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from cashward.llm.bpe import BpeTokenizer
from cashward.llm.queries import load_word_tokenizer


def tokenizer_path(filename: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_plan(request):
    """Parametrize over two Spark sessions: one using direct plans, one using large-table plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    """Load the reference ``tokenizers`` implementation whose token IDs ours must match."""
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="session")
def tokenizer(spark) -> BpeTokenizer:
    return load_word_tokenizer(spark)
