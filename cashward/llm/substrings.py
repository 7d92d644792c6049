"""Exact substring deduplication: remove passages found in earlier documents via block anchors.

1. **Index and probe.** Every document is split into blocks of half the minimum passage length, so
   each duplicate passage contains a full block of its source. The blocks are indexed by hash, and
   a sliding window of the same length probes the index at every word.
2. **Select sources.** A common block occurs in many documents, and extending each hit against all
   of them would be quadratic. Hits are therefore grouped by their context window, and each is
   paired only with the first document that has the same context.
3. **Extend.** The source is aligned with the document, and the hit is extended in both directions
   while the words match. Hashes only generate candidates; this exact comparison verifies them.

Duplicates within a batch are resolved map-side and emitted once, so a passage shared by most of the
corpus is shuffled to its bucket once per batch rather than once per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from cashward.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_words,
    find_true_runs,
    to_utf8_bytes,
    find_word_bounds,
)
from cashward.llm.frames import PassthroughColumns, expand_struct, store
from cashward.llm.records import MatchingPipeline, MapOutput, build_records
from cashward.llm.tasks import map_batches, map_column
from cashward.plans.bypass import sparse_join
from cashward.plans.sizing import get_shuffle_partitions
from cashward.plans.skew import lookup_join

# The odd base of the rolling hash, and its inverse modulo 2**64.
_HASH_BASE = 0xD6E8FEB86659FD93
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)

# A task holds the records for this much text at a time, using about two bytes per byte of text.
_TEXT_BYTES_PER_BUCKET = 16 << 20

# Sources are fetched in pages, each covering the passages that start within this many words.
_WORDS_PER_PAGE = 256

_PROBE_DTYPE = np.dtype([("anchor", "<u4"), ("doc_id", "<i8"), ("is_block", "?")])
_HIT_DTYPE = np.dtype([("anchor", "<u4"), ("doc_id", "<i8")])
_CONTEXT_WINDOW_DTYPE = np.dtype(
    [("digest", "<u8"), ("position", "<i4"), ("doc_id", "<i8")]
)
_ALIGNMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("source_id", "<i8"), ("page", "<i4"), ("shift", "<i4")]
)

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_CLEANED_TYPE = pa.struct(
    [
        ("kept", pa.string()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed_spans", _SPANS_TYPE),
    ]
)


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from ``text`` every run of ``min_words`` or more words found in a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly against the original input, not the
    deduplicated output. The remaining text keeps its spacing. Adds ``n_words``, ``n_removed`` and
    ``removed_spans`` (word positions with exclusive ends).

    Null text stays null and, like empty text, has no words. Long texts are not truncated. Rows with
    the same id, including duplicate rows, are not deduplicated against each other. Rows with a null
    id are neither modified nor used as sources. Other columns pass through unless their names
    collide with an added column. Empty input returns an empty result.
    """
    if min_words < 1:
        raise ValueError("A passage has at least one word.")
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    texts = passthrough.rows.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "text"
    ).dropna()
    anchored_docs = store(
        sparse_join(texts, store(_find_anchor_hits(texts, min_words)), ["doc_id"])
    )
    sources = store(_find_candidate_sources(anchored_docs, min_words))

    # Rows with a null id have no sources, so salt them by text hash to avoid skew. The right side's
    # zero salt is computed because Spark would rewrite a literal join key into a filter.
    salt = F.when(F.isnull("doc_id"), F.xxhash64("text")).otherwise(0)
    with_sources = sparse_join(
        passthrough.rows.withColumn("spread", salt),
        sources.withColumn("spread", F.col("doc_id") * 0),
        ["doc_id", "spread"],
        "left",
    )
    cleaned = map_column(
        F.struct("text", "sources"),
        partial(_remove_matched_spans, min_words=min_words),
        from_arrow_type(_CLEANED_TYPE).simpleString(),
    )
    result = with_sources.select("*", expand_struct(cleaned)).withColumn(
        "text", F.col("kept")
    )
    return passthrough.restore(result, "n_words", "n_removed", "removed_spans")


def _find_anchor_hits(texts: DataFrame, min_words: int) -> DataFrame:
    """Return, per ``doc_id``, the packed hashes of the ``anchors`` shared with other documents."""
    map_fn = partial(_build_probes, block=_get_block_length(min_words))
    pipeline = MatchingPipeline(
        map_fn, _PROBE_DTYPE, _match_probes, _HIT_DTYPE, _group_anchors_by_document
    )
    return pipeline.run(texts, _buckets(texts), "doc_id long, anchors binary")


def _find_candidate_sources(anchored_docs: DataFrame, min_words: int) -> DataFrame:
    """Return, per ``doc_id``, candidate pages of earlier documents and their alignment offsets."""
    map_fn = partial(_build_context_windows, min_words=min_words)
    pipeline = MatchingPipeline(
        map_fn,
        _CONTEXT_WINDOW_DTYPE,
        _find_alignments,
        _ALIGNMENT_DTYPE,
        _group_shifts_by_page,
    )
    schema = "doc_id long, source_id long, page int, shifts array<int>"
    alignments = store(pipeline.run(anchored_docs, _buckets(anchored_docs), schema))
    requested_pages = store(
        alignments.groupBy("source_id").agg(F.collect_set("page").alias("pages"))
    )
    source_pages = map_batches(
        sparse_join(
            anchored_docs.selectExpr("doc_id AS source_id", "text"),
            requested_pages,
            ["source_id"],
        ),
        partial(_extract_source_pages, min_words=min_words),
        "source_id long, page int, words binary",
    ).distinct()
    return (
        lookup_join(alignments, source_pages, ["source_id", "page"], "doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("words", "shifts")).alias("sources"))
    )


def _get_block_length(min_words: int) -> int:
    """Return the largest block length such that any ``min_words``-word run has a full block."""
    return (min_words + 1) // 2


def _buckets(texts: DataFrame) -> int:
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    return num_partitions * (
        total_bytes // (num_partitions * _TEXT_BYTES_PER_BUCKET) + 1
    )


def _compute_rolling_hashes(texts: pa.Array, window_size: int) -> RaggedArray:
    """Hash every window of ``window_size`` words in each text using polynomial prefix sums."""
    vocabulary, word_ids = split_words(RaggedArray.of_bytes(texts))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary.to_numpy(False)), np.uint64
    )[word_ids.values]
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(
        word_hashes * np.full(len(word_hashes), _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    inverse_powers = np.full(len(word_hashes), _HASH_BASE_INVERSE, np.uint64).cumprod()
    window_counts = np.maximum(word_ids.lengths - window_size + 1, 0)
    starts = concat_ranges(word_ids.offsets[:-1], window_counts)
    return RaggedArray.of_lengths(
        (prefix_sums[starts + window_size] - prefix_sums[starts])
        * inverse_powers[starts],
        window_counts,
    )


def _build_probes(batch: pa.RecordBatch, block: int) -> MapOutput:
    """Emit one probe per distinct window, plus hits for windows shared by the batch's documents."""
    windows = _compute_rolling_hashes(batch["text"], block)
    order = np.argsort(windows.values)
    hashes = windows.values[order]
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), windows.lengths)[order]
    run_starts = np.flatnonzero(run_start_mask(hashes))
    is_block = np.logical_or.reduceat(
        (windows.positions() % block == 0)[order], run_starts
    )
    probes = build_records(
        _PROBE_DTYPE,
        anchor=hashes[run_starts],
        doc_id=doc_ids[run_starts],
        is_block=is_block,
    )

    matches_next = (hashes[1:] == hashes[:-1]) & (doc_ids[1:] != doc_ids[:-1])
    hit_indices = np.flatnonzero(
        np.append(matches_next, False) | np.append(False, matches_next)
    )
    hits = build_records(
        _HIT_DTYPE, anchor=hashes[hit_indices], doc_id=doc_ids[hit_indices]
    )
    return MapOutput(probes, hashes[run_starts] >> 32, hits)


def _match_probes(probes: np.ndarray) -> np.ndarray:
    """Index a bucket's blocks and return both sides of every match with another window."""
    block_index = pd.Index(pd.unique(probes["anchor"][probes["is_block"]]))
    block_ids = block_index.get_indexer(np.ascontiguousarray(probes["anchor"]))
    probes = probes[block_ids >= 0]
    block_ids = block_ids[block_ids >= 0]
    hits = probes[np.bincount(block_ids)[block_ids] > 1]
    return build_records(_HIT_DTYPE, anchor=hits["anchor"], doc_id=hits["doc_id"])


def _group_anchors_by_document(hits: np.ndarray) -> pa.Table:
    hits = hits.take(np.argsort(hits["doc_id"]))
    starts = np.flatnonzero(run_start_mask(hits["doc_id"]))
    anchors = RaggedArray(hits["anchor"], np.append(starts, len(hits)))
    return pa.table({"doc_id": hits["doc_id"][starts], "anchors": anchors.to_binary()})


def _build_context_windows(batch: pa.RecordBatch, min_words: int) -> MapOutput:
    """Build every ``min_words``-word window around a hit, aligning within the batch if possible."""
    block = _get_block_length(min_words)
    context_words = min_words - block
    windows = _compute_rolling_hashes(batch["text"], block)
    row_indices = windows.owners()
    positions = windows.positions()
    packed_anchors = RaggedArray.of_bytes(batch["anchors"])
    anchors = RaggedArray(
        packed_anchors.values.view("<u4"), packed_anchors.offsets // 4
    )
    is_hit = pd.Index(row_indices << 32 | windows.values.astype(np.uint32)).isin(
        anchors.owners() << 32 | anchors.values
    )

    cumulative_hits = lengths_to_offsets(is_hit)
    starts = np.flatnonzero(positions + context_words < windows.lengths[row_indices])
    starts = starts[
        cumulative_hits[starts + context_words + 1] > cumulative_hits[starts]
    ]
    context_windows = build_records(
        _CONTEXT_WINDOW_DTYPE,
        digest=windows.values[starts]
        * np.uint64(pow(_HASH_BASE_INVERSE, block, 1 << 64))
        + windows.values[starts + context_words],
        position=positions[starts],
        doc_id=batch["doc_id"].to_numpy()[row_indices[starts]],
    )
    unmatched, alignments = _align_with_first_occurrence(context_windows)
    return MapOutput(unmatched, unmatched["digest"] >> 32, alignments)


def _find_alignments(found: np.ndarray) -> np.ndarray:
    return _align_with_first_occurrence(found)[1]


def _group_shifts_by_page(pairings: np.ndarray) -> pa.Table:
    table = pa.table(
        {name: np.ascontiguousarray(pairings[name]) for name in _ALIGNMENT_DTYPE.names}
    )
    grouped = table.group_by(["doc_id", "source_id", "page"], use_threads=False)
    return grouped.aggregate([("shift", "distinct")]).rename_columns(
        {"shift_distinct": "shifts"}
    )


def _align_with_first_occurrence(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows with no match in a smaller id, and distinct alignments for the rest."""
    found = found.take(np.lexsort((found["doc_id"], found["digest"])))
    is_run_start = run_start_mask(found["digest"])
    first_occurrence = found[is_run_start].take(is_run_start.cumsum() - 1)
    is_duplicate = found["doc_id"] > first_occurrence["doc_id"]
    page, page_offset = np.divmod(
        first_occurrence["position"][is_duplicate], _WORDS_PER_PAGE
    )
    alignments = pd.DataFrame(
        {
            "doc_id": found["doc_id"][is_duplicate],
            "source_id": first_occurrence["doc_id"][is_duplicate],
            "page": page,
            "shift": found["position"][is_duplicate] - page_offset,
        }
    )
    return found[~is_duplicate], build_records(
        _ALIGNMENT_DTYPE, **alignments.drop_duplicates()
    )


def _extract_source_pages(
    batch: pa.RecordBatch, min_words: int
) -> Iterator[pa.RecordBatch]:
    pages = RaggedArray.of_lists(batch["pages"])
    page_texts = []
    for row, text in enumerate(to_utf8_bytes(batch["text"])):
        words = text.split()
        for start in (pages[row] * _WORDS_PER_PAGE).tolist():
            page_texts.append(
                b" ".join(words[start : start + _WORDS_PER_PAGE + min_words - 1])
            )
    yield pa.record_batch(
        {
            "source_id": batch["source_id"].take(pages.owners()),
            "page": pages.values,
            "words": pa.array(page_texts, pa.binary()),
        }
    )


def _remove_matched_spans(docs: pa.StructArray, min_words: int) -> pa.Array:
    texts = RaggedArray.of_bytes(docs.field("text"))
    starts, _ = find_word_bounds(texts)
    word_starts = RaggedArray(starts, np.searchsorted(starts, texts.offsets))
    results = []
    for row, (text, sources) in enumerate(
        zip(to_utf8_bytes(docs.field("text")), docs.field("sources").to_pylist())
    ):
        spans = _extend_matches(text, sources, min_words) if sources else []
        cleaned_text = (
            _delete_spans(text, word_starts[row] - texts.offsets[row], spans)
            if spans
            else text
        )
        num_removed = sum(end - start for start, end in spans)
        results.append((cleaned_text, word_starts.lengths[row], num_removed, spans))
    return pa.array(results, _CLEANED_TYPE)


def _extend_matches(
    text: bytes, sources: list[dict], min_words: int
) -> list[tuple[int, int]]:
    """Compare words at each alignment and merge the maximal matches of at least ``min_words``."""
    doc_words = np.array(text.split(), object)
    is_duplicate = np.zeros(len(doc_words), bool)
    for source in sources:
        source_words = np.array(source["words"].split(), object)
        for shift in source["shifts"]:
            low = max(shift, 0)
            high = min(shift + len(source_words), len(doc_words))
            if high - low < min_words:
                continue
            for start, end in find_true_runs(
                doc_words[low:high] == source_words[low - shift : high - shift]
            ):
                if end - start >= min_words:
                    is_duplicate[low + start : low + end] = True
    return list(map(tuple, find_true_runs(is_duplicate).tolist()))


def _delete_spans(
    text: bytes, word_starts: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    """Delete each span and its trailing whitespace, or leading whitespace if it ends the text."""
    boundaries = [
        0,
        *np.append(word_starts, len(text))[np.ravel(spans)].tolist(),
        len(text),
    ]
    cleaned_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return cleaned_text.rstrip() if spans[-1][1] == len(word_starts) else cleaned_text
