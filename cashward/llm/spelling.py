"""Word features for language identification: script, letter count and character n-grams."""

from __future__ import annotations

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cashward.llm.arrays import (
    RaggedArray,
    EncodedWords,
    is_space,
    run_start_mask,
    find_true_runs_by_row,
)

# Unicode code point ranges for each script. All other letters fall into one catch-all script.
SCRIPT_RANGES = {
    "Latin": [
        (0x41, 0x2AF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NUM_SCRIPTS = len(SCRIPT_RANGES) + 1
_LATIN_INDEX = list(SCRIPT_RANGES).index("Latin")

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_SIZE_THRESHOLDS = (0x80, 0x800, 0x10000)

MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
NUM_FEATURES = 1 << _FEATURE_BITS

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class WordFeatures(NamedTuple):
    """Per-word letter count (``letters``), ``script`` and hashed character n-grams.

    ``grams`` has one row per n-gram length and one column per character; ``starts`` holds each
    word's first column. A cell is the hash of the n-gram starting there, or 0 if there is none.
    """

    letters: np.ndarray
    script: np.ndarray
    grams: np.ndarray
    starts: np.ndarray


def split_words_by_script(
    texts: RaggedArray,
) -> tuple[EncodedWords, np.ndarray, np.ndarray]:
    """Tokenize on whitespace and script changes. Return the words and their start/end offsets."""
    is_non_space = ~is_space(texts.values)
    starts, ends = find_true_runs_by_row(
        is_non_space, np.append(texts.offsets, _find_script_boundaries(texts.values))
    )
    words = RaggedArray.of_lengths(
        texts.values[is_non_space], ends - starts
    ).to_binary()
    return EncodedWords.of(words, np.searchsorted(starts, texts.offsets)), starts, ends


def extract_word_features(words: pa.Array) -> WordFeatures:
    """Extract features from lowercased words, treating non-letters and word edges as boundaries."""
    word_bytes = RaggedArray.of_bytes(words)
    space_delimited = np.insert(
        word_bytes.values, word_bytes.offsets[:-1], ord(" ")
    ).tobytes()
    text = space_delimited.decode(errors="replace").lower() + "\0" * MAX_NGRAM_LENGTH
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    num_chars = len(code_points) - MAX_NGRAM_LENGTH
    starts = np.flatnonzero(code_points == ord(" "))
    is_letter = _build_letter_table()[code_points]
    code_points = code_points * is_letter

    ngrams = np.empty((MAX_NGRAM_LENGTH, num_chars), np.uint32)
    hashes = np.ones(num_chars, np.uint32)
    is_valid = is_letter[:num_chars]
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ hashes >> 15) * _HASH_MULTIPLIER
            + code_points[offset : offset + num_chars]
        ) * _HASH_MULTIPLIER
        # A valid n-gram contains at least one letter and has boundaries only at its ends.
        if offset == 1:
            is_valid = is_valid | is_letter[1 : 1 + num_chars]
        elif offset > 1:
            is_valid = is_valid & is_letter[offset - 1 : offset - 1 + num_chars]
        ngrams[offset] = np.maximum(hashes >> (32 - _FEATURE_BITS), 1) * is_valid
    return WordFeatures(
        letters=np.add.reduceat(is_letter, starts, dtype=np.int32),
        script=_build_script_table()[np.maximum.reduceat(code_points, starts)],
        grams=ngrams,
        starts=starts,
    )


def _find_script_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each letter whose script differs from the previous letter's."""
    non_ascii = _decode_code_points(data[data >= 0x80])
    if (
        _build_script_table()[non_ascii[_build_letter_table()[non_ascii]]]
        == _LATIN_INDEX
    ).all():
        return np.empty(0, np.int64)
    code_points = _decode_code_points(data)
    byte_lengths = 1 + np.searchsorted(
        _UTF8_SIZE_THRESHOLDS, code_points, "right"
    ).astype(np.int8)
    letter_indices = np.flatnonzero(_build_letter_table()[code_points])
    boundary_indices = letter_indices[
        run_start_mask(_build_script_table()[code_points[letter_indices]])
    ][1:]
    return byte_lengths.cumsum()[boundary_indices - 1]


def _decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 to code points, replacing each invalid byte with a question mark."""
    text = data.tobytes().decode(errors="surrogateescape")
    return np.frombuffer(text.encode("utf-32-le", errors="replace"), "<u4")


@cache
def _build_letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


@cache
def _build_script_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, NUM_SCRIPTS - 1, np.uint8)
    for script_index, ranges in enumerate(SCRIPT_RANGES.values()):
        for first, last in ranges:
            table[first : last + 1] = script_index
    return table
