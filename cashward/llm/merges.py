"""Exact byte-pair encoding (BPE) merges: lowest-ranked pair first, leftmost on ties."""

from __future__ import annotations

import heapq
from functools import cached_property

import numpy as np
import pandas as pd

from cashward.llm.arrays import RaggedArray, concat_ranges

# Vectorized merging is quadratic in word length, so longer words use a heap instead.
_LONG_WORD_THRESHOLD = 40

_NO_RANK = np.iinfo(np.uint64).max


class MergeTable:
    """A BPE merge table, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, merges: np.ndarray) -> None:
        self._pairs = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        self._merged = merges[:, 2]

    def apply(self, words: RaggedArray) -> RaggedArray:
        """Merge each word's token ids until no mergeable pair remains."""
        ids = words.values.copy()
        lengths = words.lengths.copy()
        starts = words.offsets[:-1]
        for word_idx in np.flatnonzero(lengths > _LONG_WORD_THRESHOLD):
            merged = self._apply_to_long(words[word_idx].tolist())
            ids[starts[word_idx] : starts[word_idx] + len(merged)] = merged
            lengths[word_idx] = len(merged)

        # Batch words by length, longest first. Each pass applies one merge to every unfinished
        # word, which then joins the batch of words that are one token shorter.
        rows = np.empty(0, np.int64)
        tokens = np.empty((0, _LONG_WORD_THRESHOLD), np.int64)
        for width in range(_LONG_WORD_THRESHOLD, 1, -1):
            columns = np.arange(width)
            new_rows = np.flatnonzero(words.lengths == width)
            rows = np.concatenate([rows, new_rows])
            tokens = np.concatenate(
                [tokens, words.values[starts[new_rows, None] + columns]]
            )
            pairs = tokens[:, :-1] << 32 | tokens[:, 1:]
            ranks = (
                self._pairs.get_indexer(pairs.ravel())
                .view(np.uint64)
                .reshape(pairs.shape)
            )
            merge_pos = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(rows)), merge_pos]

            done = rank == _NO_RANK
            ids[starts[rows[done], None] + columns] = tokens[done]
            lengths[rows[done]] = width
            rows = rows[~done]
            tokens = tokens[~done]
            merge_pos = merge_pos[~done]
            rank = rank[~done]
            tokens = np.where(
                columns[:-1] < merge_pos[:, None], tokens[:, :-1], tokens[:, 1:]
            )
            tokens[np.arange(len(rows)), merge_pos] = self._merged[rank]
        ids[starts[rows]], lengths[rows] = tokens[:, 0], 1
        return RaggedArray.of_lengths(ids[concat_ranges(starts, lengths)], lengths)

    @cached_property
    def _ranks(self) -> dict[tuple[int, int], int]:
        return {
            divmod(pair, 1 << 32): rank
            for rank, pair in enumerate(self._pairs.tolist())
        }

    def _apply_to_long(self, word: list[int]) -> list[int]:
        ids: list[int | None] = [None, *word, None]
        prev_idx = list(range(-1, len(ids)))
        next_idx = list(range(1, len(ids) + 1))
        heap: list[tuple[int, int]] = []

        def get_rank(left: int) -> int | None:
            return self._ranks.get((ids[left], ids[next_idx[left]]))

        def push_pair(left: int) -> None:
            if (rank := get_rank(left)) is not None:
                heapq.heappush(heap, (rank, left))

        for left in range(1, len(word)):
            push_pair(left)
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank(left) == rank:
                right = next_idx[left]
                ids[left], ids[right] = int(self._merged[rank]), None
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_pair(prev_idx[left])
                push_pair(left)
        return [token for token in ids if token is not None]
