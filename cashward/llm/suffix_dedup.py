"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

The index (see ``suffix_index``) reports candidate windows whose sampled suffix has a long match. A
byte-level comparison then discards the false positives, and the remaining windows are removed.

The comparison works on *segments*: the bytes of all windows that sampled the same suffix. Equal
windows lie at the same distance from suffixes with equal prefixes, so segments are grouped by
prefix. Where a group is skewed, as at the ends of a common passage, its segments are split into
narrower ones and regrouped by the longer substring that all their windows contain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashward.llm.arrays import RaggedArray, find_true_runs_by_row, find_true_runs
from cashward.llm.frames import PassthroughColumns, expand_struct, store
from cashward.llm.suffix_arrays import (
    SuffixSampler,
    rows_to_byte_strings,
    build_range_mask,
)
from cashward.llm.suffix_index import DOCUMENT_KEY, SuffixIndex, with_document_key
from cashward.llm.tasks import map_batches, map_column, map_numbered_groups
from cashward.plans.frames import union_by_name
from cashward.plans.running import find_skewed_groups
from cashward.plans.scratch import scratch_folder

# Number of segments a task compares at a time. Each takes about 2 KB of memory.
_SEGMENTS_PER_BUCKET = 30_000

# A segment in a skewed group is split into at most this many narrower segments.
_NARROWING_FACTOR = 13

# ``lead`` is the distance from a segment's first window to its suffix.
_SEGMENT_SCHEMA = (
    "bytes binary, lead int, copies long, doc long, text_hash long, start int"
)
_RANGE_SCHEMA = "doc long, text_hash long, start int, end int"
_CLEANED_TYPE = (
    "struct<kept: binary, n_bytes: long, n_removed: long,"
    " removed_spans: array<struct<start: long, end: long>>>"
)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, batches: int = 4
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including the first and any that overlap within one text. Texts are
    compared as UTF-8, and repeats are detected in the input only, not in the cleaned output. Adds
    ``kept`` (the remaining bytes, which may end mid-character), ``n_bytes``, ``n_removed``, and the
    maximal ``removed_spans`` with exclusive ends. ``batches`` sets how many batches are used to
    build the temporary index and does not affect the result.

    Null text is treated as empty, and long texts are not truncated. Every row is a separate
    document regardless of its id, even a null one, so duplicate rows count as repeats of each
    other. Other columns pass through unless they share a name with an added column. Empty input
    returns an empty result.
    """
    if batches < 1:
        raise ValueError("There is at least one batch.")
    spark = docs.sparkSession
    input_df = PassthroughColumns(docs, "doc_id", "text").rows
    batch_col = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    with scratch_folder(spark) as index_dir:
        index = SuffixIndex(spark, index_dir, min_bytes)
        for batch_id in range(batches):
            index.add(input_df.where(batch_col == batch_id), f"batch.{batch_id}")
        candidates_df = _collect_candidate_ranges(index)
    return _verify_and_remove_repeats(docs, candidates_df, index.sampling)


def remove_indexed_repeats(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Apply ``remove_repeated_bytes`` to all documents already added to a persistent ``index``."""
    return _verify_and_remove_repeats(
        docs, _collect_candidate_ranges(index), index.sampling
    )


def _collect_candidate_ranges(index: SuffixIndex) -> DataFrame:
    return store(_group_ranges_by_document(index.matches(), "suspect"))


def _verify_and_remove_repeats(
    docs: DataFrame, candidates_df: DataFrame, sampling: SuffixSampler
) -> DataFrame:
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed_df = with_document_key(passthrough.rows)
    segments_df = map_batches(
        keyed_df.select(*DOCUMENT_KEY, "text").join(candidates_df, DOCUMENT_KEY),
        partial(_extract_segments, sampling=sampling),
        _SEGMENT_SCHEMA,
    )
    unique_df = _group_ranges_by_document(
        _find_unique_windows(segments_df, sampling, sampling.choices), "cleared"
    )
    verified_df = store(candidates_df.join(unique_df, DOCUMENT_KEY, "left"))
    cleaned_col = map_column(
        F.struct("text", "suspect", "cleared"),
        partial(_remove_duplicate_ranges, window=sampling.window),
        _CLEANED_TYPE,
    )
    result_df = keyed_df.join(verified_df, DOCUMENT_KEY, "left").select(
        "*", expand_struct(cleaned_col)
    )
    return passthrough.restore(
        result_df, "kept", "n_bytes", "n_removed", "removed_spans"
    )


def _group_ranges_by_document(ranges_df: DataFrame, name: str) -> DataFrame:
    return ranges_df.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias(name)
    )


def _find_unique_windows(
    pieces: DataFrame, sampling: SuffixSampler, width: int
) -> DataFrame:
    """Return the ranges of windows that occur exactly once among the segments in ``pieces``.

    Each segment's window-to-suffix distances must fall in a single band of size ``width``.
    Identical segments are collapsed to a count, since a segment with a unique window has only one
    copy and one location.
    """
    band_min_expr = f"lead - lead % {width}"
    band_max_expr = f"least({band_min_expr} + {width}, {sampling.choices}) - 1"
    common_expr = f"substring(bytes, lead % {width} + 1, {sampling.window} - ({band_max_expr}) + {band_min_expr})"
    location_aggs = [F.min(name).alias(name) for name in (*DOCUMENT_KEY, "start")]
    distinct_df = store(
        pieces.groupBy("bytes", "lead")
        .agg(F.sum("copies").alias("copies"), *location_aggs)
        .selectExpr("*", f"xxhash64({band_min_expr}, {common_expr}) AS core")
    )
    skewed_keys_df = (
        find_skewed_groups(distinct_df, ["core"], [*DOCUMENT_KEY, "start"])
        if width > 1
        else None
    )
    unskewed_df = (
        distinct_df
        if skewed_keys_df is None
        else distinct_df.join(skewed_keys_df, "core", "left_anti")
    )

    num_buckets = distinct_df.count() // _SEGMENTS_PER_BUCKET + 1
    bucketed_df = unskewed_df.selectExpr(
        "* EXCEPT (core)", f"int(pmod(core, {num_buckets})) AS bucket"
    )
    unique_df = map_numbered_groups(
        bucketed_df,
        "bucket",
        partial(_compare_segments, sampling=sampling),
        _RANGE_SCHEMA,
    )
    if skewed_keys_df is None:
        return unique_df
    next_width = -(-width // _NARROWING_FACTOR)
    narrowed_df = _narrowed(
        distinct_df.join(skewed_keys_df, "core", "left_semi"),
        sampling.window,
        next_width,
    )
    return union_by_name(
        unique_df, _find_unique_windows(narrowed_df, sampling, next_width)
    )


def _narrowed(pieces: DataFrame, window: int, width: int) -> DataFrame:
    """Split segments so that each one's window-to-suffix distances fit in one band of ``width``."""
    return (
        pieces.selectExpr("*", f"lead - length(bytes) + {window} AS nearest")
        .selectExpr(
            "*",
            f"explode(sequence(nearest - nearest % {width}, lead, {width})) AS band",
        )
        .selectExpr(
            "*",
            f"least(band + {width - 1}, lead) AS far",
            "greatest(band, nearest) AS near",
        )
        .selectExpr(
            f"substring(bytes, lead - far + 1, far - near + {window}) AS bytes",
            "far AS lead",
            "copies",
            *DOCUMENT_KEY,
            "start + lead - far AS start",
        )
    )


def _extract_segments(
    batch: pa.RecordBatch, sampling: SuffixSampler
) -> Iterator[pa.RecordBatch]:
    texts = RaggedArray.of_bytes(batch["text"])
    # Slice segments from a copy, because Arrow never releases a memoryview passed to it.
    data = texts.values.tobytes()
    for starts, ends, suffix_positions in sampling.samples(
        texts.values, _build_byte_mask(texts, batch["suspect"])
    ):
        lengths = ends - starts + sampling.window - 1
        row_indices = np.searchsorted(texts.offsets, starts, "right") - 1
        segments = [
            data[offset : offset + size]
            for offset, size in zip(starts.tolist(), lengths.tolist())
        ]
        yield pa.record_batch(
            {
                "bytes": pa.array(segments, pa.binary()),
                "lead": (suffix_positions - starts).astype(np.int32),
                "copies": np.ones(len(row_indices), np.int64),
                **{name: batch[name].take(row_indices) for name in DOCUMENT_KEY},
                "start": (starts - texts.offsets[row_indices]).astype(np.int32),
            }
        )


def _compare_segments(pieces: pa.Table, sampling: SuffixSampler) -> pa.Table:
    """Align segments at their suffixes and return the windows found in no other segment."""
    texts = RaggedArray.of_bytes(pieces["bytes"].combine_chunks())
    leads = pieces["lead"].to_numpy()
    window = sampling.window
    window_counts = texts.lengths - sampling.window + 1
    # These views can extend into adjacent segments, but a segment's own windows never do.
    contexts = sliding_window_view(np.pad(texts.values, window), window)
    suffix_positions = texts.offsets[:-1] + leads
    left_lcp = _LcpArray(contexts[suffix_positions, ::-1])
    right_lcp = _LcpArray(contexts[suffix_positions + window])

    is_unique = np.zeros((len(texts), sampling.choices + 1), bool)
    for distance in range(sampling.choices):
        rows = np.flatnonzero((distance <= leads) & (leads - distance < window_counts))
        window_ids = left_lcp.names(distance, rows) * len(texts) + right_lcp.names(
            window - distance, rows
        )
        is_unique[rows, leads[rows] - distance] = ~pd.Index(window_ids).duplicated(
            keep=False
        )
    is_unique[pieces["copies"].to_numpy() > 1] = False

    rows, window_offsets = np.divmod(
        find_true_runs(is_unique.ravel()), is_unique.shape[1]
    )
    doc_keys = pieces.select(DOCUMENT_KEY).take(rows[:, 0])
    starts, ends = (
        (pieces["start"].to_numpy()[rows] + window_offsets).astype(np.int32).T
    )
    return doc_keys.append_column("start", pa.array(starts)).append_column(
        "end", pa.array(ends)
    )


class _LcpArray:
    """Longest common prefix (LCP) lengths of adjacent strings in sorted order."""

    def __init__(self, strings: np.ndarray) -> None:
        order = np.argsort(rows_to_byte_strings(strings))
        sorted_strings = strings[order]
        mismatches = sorted_strings[1:] != sorted_strings[:-1]
        self._shared = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1]
        )
        self._ranks = np.argsort(order)

    def names(self, length: int, rows: np.ndarray) -> np.ndarray:
        """Return ids for ``rows`` that are equal iff the strings' first ``length`` bytes match."""
        return np.append(0, np.cumsum(self._shared < length))[self._ranks[rows]]


def _remove_duplicate_ranges(docs: pa.StructArray, window: int) -> pa.Array:
    texts = RaggedArray.of_bytes(docs.field("text"))
    is_repeat_start = _build_byte_mask(
        texts, docs.field("suspect")
    ) & ~_build_byte_mask(texts, docs.field("cleared"))
    starts, ends = find_true_runs_by_row(is_repeat_start, texts.offsets)
    is_removed = build_range_mask(len(texts.values), starts, ends + window - 1)

    starts, ends = find_true_runs_by_row(is_removed, texts.offsets)
    row_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    n_removed = np.bincount(row_indices, ends - starts, len(texts)).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [starts - texts.offsets[row_indices], ends - texts.offsets[row_indices]],
        ["start", "end"],
    )
    return pa.StructArray.from_arrays(
        [
            RaggedArray.of_lengths(
                texts.values[~is_removed], texts.lengths - n_removed
            ).to_binary(),
            texts.lengths,
            n_removed,
            pa.ListArray.from_arrays(np.searchsorted(starts, texts.offsets), spans),
        ],
        ["kept", "n_bytes", "n_removed", "removed_spans"],
    )


def _build_byte_mask(texts: RaggedArray, range_lists: pa.Array) -> np.ndarray:
    """Return a mask of the bytes covered by each text's ranges. A null list is treated as empty."""
    text_offsets = texts.offsets[pc.list_parent_indices(range_lists).to_numpy()]
    ranges = range_lists.flatten()
    starts, ends = (
        text_offsets + ranges.field(name).to_numpy() for name in ("start", "end")
    )
    return build_range_mask(len(texts.values), starts, ends)
