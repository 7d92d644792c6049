"""Byte-level BPE vocabulary: pre-tokenize text, encode words as token ids and decode ids to text."""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from cashward.llm.arrays import (
    RaggedArray,
    EncodedWords,
    lengths_to_offsets,
    split_words,
)
from cashward.llm.merges import MergeTable

# Byte-level BPE maps printable Latin-1 bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(
        (byte for byte in range(256) if byte not in _PRINTABLE_BYTES), start=0x100
    )
)

# Normalizer and pre-tokenizer config of a tokenizer that lowercases text and drops whitespace.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)
_WORD_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN.pattern},
    "behavior": "Removed",
    "invert": True,
}

# Latin, Cyrillic, punctuation, kana, Han and Hangul characters that never compose, keep their
# length when lowercased, and have the same category in every Unicode version in use.
PLAIN_CHARACTERS = (
    "!-~\u00a1-\u012f\u0131-\u017f\u0400-\u045f\u2010-\u2027"
    "\u3001-\u3002\u3041-\u3094\u30a1-\u30fc\u4e00-\u9fa5\uac00-\ud7a3"
)


class Vocabulary:
    """A byte-level BPE loaded from ``tokenizers`` JSON, with an optional end-of-word suffix."""

    def __init__(self, tokenizer_json: bytes) -> None:
        spec = json.loads(tokenizer_json)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        token_to_id = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        byte_chars = [
            chr(code_point)
            for code_point in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        ]
        self._byte_ids = np.array([token_to_id[char] for char in byte_chars], np.int32)
        self._last_byte_ids = np.array(
            [token_to_id[char + suffix] for char in byte_chars], np.int32
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merge_rules = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merge_rules, np.int64).reshape(-1, 3))

        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | self._special).items()
        }
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        self._decodes_to_bytes = spec["decoder"] is not None
        self._drops_space = _drops_space(spec)
        # The library is only needed for its Unicode tables, so load it with an empty vocabulary.
        empty_vocab_overrides = {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(spec | empty_vocab_overrides))

    def __len__(self) -> int:
        return len(self._tokens)

    def split(self, texts: RaggedArray) -> EncodedWords:
        """Normalize and pre-tokenize texts into words and special tokens."""
        if not self._drops_space:
            return EncodedWords.of(
                *self._split_any(texts.to_binary().cast(pa.string()))
            )

        # No token spans whitespace here, so deduplicate the chunks and process each one once.
        chunks = split_words(texts)
        distinct_chunks = chunks.distinct.cast(pa.string())
        slow_path_pattern = "|".join(
            [f"[^{PLAIN_CHARACTERS}]", *map(regex.escape, self._special)]
        )
        is_plain = ~pc.match_substring_regex(
            distinct_chunks, slow_path_pattern
        ).to_numpy(zero_copy_only=False)
        fast_words, fast_offsets = self._split_plain(distinct_chunks.filter(is_plain))
        slow_words, slow_offsets = self._split_any(distinct_chunks.filter(~is_plain))
        words = pa.concat_arrays([fast_words, slow_words]).dictionary_encode()
        codes = words.indices.to_numpy()
        codes_by_chunk = RaggedArray.interleave(
            is_plain,
            RaggedArray(codes[: len(fast_words)], fast_offsets),
            RaggedArray(codes[len(fast_words) :], slow_offsets),
        )
        return EncodedWords(words.dictionary, chunks.expand(codes_by_chunk))

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Encode words from ``split`` as token ids by applying the BPE merges to their bytes."""
        special_tokens = pa.array(
            [token.encode() for token in self._special], pa.binary()
        )
        special_indices = (
            pc.index_in(words.to_binary(), special_tokens).fill_null(-1).to_numpy()
        )
        special_ids = np.array(list(self._special.values()), np.int32)[
            special_indices[special_indices >= 0]
        ]

        regular_words = words.take(np.flatnonzero(special_indices < 0))
        ids = self._byte_ids[regular_words.values]
        last_byte_indices = regular_words.offsets[1:] - 1
        ids[last_byte_indices] = self._last_byte_ids[
            regular_words.values[last_byte_indices]
        ]
        return RaggedArray.interleave(
            special_indices < 0,
            self._merges.apply(RaggedArray(ids, regular_words.offsets)),
            RaggedArray(special_ids, np.arange(len(special_ids) + 1)),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, keeping special tokens and skipping unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self))
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        tokens = pa.ListArray.from_arrays(
            offsets, self._tokens.take(flat_ids[is_known])
        )
        if not self._decodes_to_bytes:
            return pc.binary_join(tokens, " ")
        joined_tokens = pc.binary_join(tokens, "").to_pylist()
        return pa.array(
            [_token_to_bytes(text).decode(errors="replace") for text in joined_tokens],
            pa.string(),
        )

    @staticmethod
    def _split_plain(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize chunks of ``PLAIN_CHARACTERS``; return the words and per-chunk offsets."""
        chunk_bytes = RaggedArray.of_bytes(chunks)
        joined_text = chunk_bytes.ended_by(ord(" ")).values.tobytes().decode()
        words = pa.array(
            _WORD_PATTERN.findall(joined_text.lower(), concurrent=False), pa.binary()
        )
        return words, np.searchsorted(
            RaggedArray.of_bytes(words).offsets, chunk_bytes.offsets
        )

    def _split_any(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize arbitrary texts; return the words and per-text offsets."""
        words = pa.array(map(self._words_in, texts.to_pylist()), pa.list_(pa.binary()))
        return words.flatten(), lengths_to_offsets(words.value_lengths().to_numpy())

    def _words_in(self, text: str) -> list[bytes]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        words = []
        for segment in self._around_special.split(text):
            if segment in self._special:
                words.append(segment.encode())
            else:
                normalized = (
                    normalizer.normalize_str(segment) if normalizer else segment
                )
                words += [
                    _token_to_bytes(word)
                    for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    @cached_property
    def _around_special(self) -> regex.Pattern:
        longest_first = sorted(self._special, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


def _get_pretokenizers(spec: dict) -> list[dict]:
    pre_tokenizer = spec["pre_tokenizer"] or {"type": None}
    return pre_tokenizer.get("pretokenizers", [pre_tokenizer])


def _drops_space(spec: dict) -> bool:
    *split_steps, byte_level = _get_pretokenizers(spec)
    is_lowercasing = (spec["normalizer"] or {}).get(
        "normalizers"
    ) == _LOWERCASE_NORMALIZERS
    return (
        is_lowercasing
        and split_steps == [_WORD_PRETOKENIZER]
        and not byte_level["use_regex"]
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    last_pre_tokenizer = _get_pretokenizers(spec)[-1]
    if model["type"] != "BPE" or last_pre_tokenizer["type"] != "ByteLevel":
        raise ValueError("The tokenizer must be a byte-level BPE.")
    options = {
        "add_prefix_space": last_pre_tokenizer["add_prefix_space"],
        "decoder": spec["decoder"] and spec["decoder"]["type"] != "ByteLevel",
    }
    for name in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        options[name] = model.get(name)
    for name in ("single_word", "lstrip", "rstrip"):
        options[name] = any(token[name] for token in spec["added_tokens"])
    if spec["normalizer"]:
        options["normalized"] = any(
            token["normalized"] for token in spec["added_tokens"]
        )
    if unsupported := [name for name, value in options.items() if value]:
        raise ValueError(f"Unsupported tokenizer options: {', '.join(unsupported)}.")
