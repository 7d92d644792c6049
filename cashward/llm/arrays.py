"""Ragged arrays backed by flat NumPy arrays, for vectorized processing of whole batches."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key changes value."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one (start, exclusive end) row for each maximal run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def find_true_runs_by_row(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of runs of true values, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def to_single_row_list(values: np.ndarray) -> pa.Array:
    """Return an Arrow list array with a single row containing all the values."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def to_utf8_bytes(texts: pa.Array) -> list[bytes | None]:
    """Return the raw bytes of each text without decoding them."""
    return texts.cast(pa.large_binary()).to_pylist()


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows.

    Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and every value belongs to a row.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Return a byte view of a string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Return a view of a numeric list array. Null lists become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(), lengths)

    @classmethod
    def interleave(
        cls, mask: np.ndarray, true_rows: RaggedArray, false_rows: RaggedArray
    ) -> RaggedArray:
        """Take rows in order from ``true_rows`` where ``mask`` is true, else ``false_rows``."""
        combined = cls.of_lengths(
            np.concatenate([true_rows.values, false_rows.values]),
            np.concatenate([true_rows.lengths, false_rows.lengths]),
        )
        return combined.take(
            np.where(mask, mask.cumsum(), len(true_rows) + (~mask).cumsum()) - 1
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return concat_ranges(np.zeros(len(self), np.int64), self.lengths)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        lengths = self.lengths[row_indices]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.offsets[row_indices], lengths)], lengths
        )

    def ended_by(self, value: int) -> RaggedArray:
        """Return a copy with ``value`` appended to every row."""
        return RaggedArray.of_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )

    def joined(self, group_offsets: np.ndarray) -> RaggedArray:
        """Concatenate rows ``group_offsets[i]:group_offsets[i + 1]`` into row ``i``."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets_buffer = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets_buffer, data_buffer]
        )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch: the distinct words and each text's indices into them."""

    distinct: pa.Array
    codes: RaggedArray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), offsets))

    def expand(self, word_rows: RaggedArray) -> RaggedArray:
        """Given one row per distinct word, concatenate the rows of each text's words."""
        return word_rows.take(self.codes.values).joined(self.codes.offsets)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def find_word_bounds(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each word."""
    return find_true_runs_by_row(~is_space(texts.values), texts.offsets)


def split_words(texts: RaggedArray) -> EncodedWords:
    """Split texts on ASCII whitespace."""
    starts, ends = find_word_bounds(texts)
    words = RaggedArray.of_lengths(texts.values[~is_space(texts.values)], ends - starts)
    return EncodedWords.of(words.to_binary(), np.searchsorted(starts, texts.offsets))
