"""In-memory sparse suffix arrays: suffix sampling, sorting, scanning and merging.

A *window* is a substring of the minimum repeat length. Each window selects one suffix that starts
inside it, its minimizer, based only on the window's bytes (Grabowski and Raniszewski, "Sampling the
suffix array with minimizers", SPIRE 2015). Equal windows therefore select suffixes with equal
prefixes, so sorting only about one in 75 suffixes still finds every repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cashward.llm.arrays import RaggedArray, run_start_mask
from cashward.llm.records import build_records

# A document and a half-open range [start, end) of window start positions within it.
LOCATION_DTYPE = np.dtype(
    [("doc", "<i8"), ("text_hash", "<i8"), ("start", "<i4"), ("end", "<i4")]
)

# Sample windows in chunks of this size so that the working arrays fit in the CPU cache.
_WINDOWS_PER_CHUNK = 1 << 16

_ODD_32 = np.uint32(0x9E3779B1)
_ODD_64 = np.uint64(0x9E3779B97F4A7C15)


class SuffixSamples(NamedTuple):
    """Ranges ``[start, end)`` of windows and the ``position`` of the suffix each range selects."""

    start: np.ndarray
    end: np.ndarray
    position: np.ndarray


@dataclass(frozen=True)
class SuffixSampler:
    """Select the suffixes and sort depth needed to find all repeats of ``window`` bytes."""

    window: int

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("A repeat has at least one byte.")

    @property
    def depth(self) -> int:
        """Length of the prefix used as the sort key. A shared prefix counts as a long match."""
        return max(1, self.window // 4)

    @property
    def choices(self) -> int:
        """Number of candidate suffixes whose prefix fits entirely inside a window."""
        return self.window - self.depth + 1

    @property
    def entry(self) -> np.dtype:
        """Dtype of an entry: the prefix (``head``) and its windows' location (``place``)."""
        return np.dtype([("head", f"S{self.depth}"), ("place", LOCATION_DTYPE)])

    def samples(
        self, data: np.ndarray, window_mask: np.ndarray
    ) -> Iterator[SuffixSamples]:
        """Yield the leftmost suffix with the minimum prefix hash per window in ``window_mask``."""
        for chunk_start in range(0, len(data), _WINDOWS_PER_CHUNK):
            window_starts = np.flatnonzero(
                window_mask[chunk_start : chunk_start + _WINDOWS_PER_CHUNK]
            )
            if not len(window_starts):
                continue
            chunk = data[
                chunk_start : chunk_start + window_starts[-1] + self.window
            ].astype(np.uint32)
            hashes = _reduce_sliding_windows(chunk, self.depth, _mix_hashes) * _ODD_32
            sort_keys = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
            minimizers = (
                _reduce_sliding_windows(sort_keys, self.choices, np.minimum)[
                    window_starts
                ]
                & (1 << 31) - 1
            )
            run_starts = np.flatnonzero(
                run_start_mask(
                    minimizers, window_starts - np.arange(len(window_starts))
                )
            )
            ends = window_starts[np.append(run_starts[1:], len(window_starts)) - 1] + 1
            yield SuffixSamples(
                chunk_start + window_starts[run_starts],
                chunk_start + ends,
                chunk_start + minimizers[run_starts],
            )

    def suffixes(
        self, texts: RaggedArray, doc_ids: np.ndarray, text_hashes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield sampled suffixes in chunks. For periodic text, every suffix may be sampled."""
        for start, end, position in self.samples(
            texts.values, self._whole_windows(texts)
        ):
            row = np.searchsorted(texts.offsets, start, "right") - 1
            text_offset = texts.offsets[row]
            yield build_records(
                self.entry,
                head=rows_to_byte_strings(
                    sliding_window_view(texts.values, self.depth)[position]
                ),
                place=build_records(
                    LOCATION_DTYPE,
                    doc=doc_ids[row],
                    text_hash=text_hashes[row],
                    start=start - text_offset,
                    end=end - text_offset,
                ),
            )

    def _whole_windows(self, texts: RaggedArray) -> np.ndarray:
        """Return a mask of the byte positions that start a window contained in a single text."""
        starts = texts.offsets[:-1]
        window_counts = np.maximum(texts.lengths - self.window + 1, 0)
        return build_range_mask(len(texts.values), starts, starts + window_counts)


def merge_suffix_arrays(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Merge entries into a single suffix array. The stable sort merges already sorted runs."""
    entries = np.concatenate(arrays)
    return entries.take(np.argsort(entries["head"], kind="stable"))


def find_matches_within(suffix_array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the array deduplicated by prefix, and the locations of entries that share a prefix."""
    is_first = run_start_mask(suffix_array["head"])
    is_unique = is_first & np.roll(is_first, -1)
    return suffix_array[is_first], suffix_array["place"][~is_unique]


def find_matches_between(
    incoming: np.ndarray, existing: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unmatched entries of ``incoming``, and the locations of matches in both arrays.

    Prefixes must be unique within each array.
    """
    prefixes = np.concatenate([existing["head"], incoming["head"]])
    order = np.argsort(prefixes, kind="stable")
    match_positions = np.flatnonzero(~run_start_mask(prefixes[order]))
    existing_indices = order[match_positions - 1]
    incoming_indices = order[match_positions] - len(existing)
    return np.delete(incoming, incoming_indices), np.concatenate(
        [existing["place"][existing_indices], incoming["place"][incoming_indices]]
    )


def hash_prefixes(entries: np.ndarray) -> np.ndarray:
    """Compute a 32-bit hash of each prefix, independent of the hash used for sampling."""
    prefixes = np.ascontiguousarray(entries["head"])
    weights = np.full(prefixes.itemsize, _ODD_64).cumprod()
    return (
        np.einsum(
            "ij,j->i", prefixes.view(np.uint8).reshape(-1, prefixes.itemsize), weights
        )
        >> 32
    )


def joined(locations: np.ndarray) -> np.ndarray:
    """Merge directly adjacent location ranges within each document."""
    locations = locations.take(
        np.lexsort((locations["start"], locations["text_hash"], locations["doc"]))
    )
    is_run_start = run_start_mask(locations["doc"], locations["text_hash"])
    is_run_start[1:] |= locations["start"][1:] != locations["end"][:-1]
    merged = locations[is_run_start]
    merged["end"] = locations["end"][np.roll(is_run_start, -1)]
    return merged


def build_range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any of the ranges, which may overlap."""
    order = np.argsort(starts)
    ends = np.maximum.accumulate(ends[order])
    starts = np.maximum(starts[order], np.append(0, ends)[:-1])
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def rows_to_byte_strings(rows: np.ndarray) -> np.ndarray:
    """Convert each row of a byte matrix to a fixed-width string that sorts lexicographically."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _mix_hashes(front: np.ndarray, back: np.ndarray) -> np.ndarray:
    return (front ^ front >> 15) * _ODD_32 + back


def _reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
