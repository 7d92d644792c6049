"""Deduplicate multi-line chunks across a corpus using content-defined chunking.

A rolling hash is computed over a document's line hashes, and a chunk ends at each local minimum
(Bjørner, Blass and Gurevich, "Content-dependent chunking for differential compression", 2010).
Boundaries depend only on nearby lines, so a shared passage is split the same way at any position.
Chunks are counted by hash; only those with a duplicate hash are fetched and compared byte for byte.

Boundaries near the ends of a passage depend on the lines outside it. As a result, a line or two may
remain at either end of a duplicate passage, and a passage of only a few lines is often kept whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cashward.llm.arrays import to_utf8_bytes
from cashward.llm.frames import (
    DOCUMENT_KEY_TYPE,
    PassthroughColumns,
    document_key,
    expand_struct,
    store,
)
from cashward.llm.tasks import map_batches, map_column
from cashward.plans.bypass import sparse_join
from cashward.plans.skew import lookup_join

# Polynomial rolling hash with an odd base, over a sliding window of lines.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MODULUS = 1 << 64
_ROLLING_WINDOW_LINES = 2
_OLDEST_LINE_WEIGHT = pow(_HASH_BASE, _ROLLING_WINDOW_LINES, _HASH_MODULUS)

_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_CHUNK_SCHEMA = (
    f"key {DOCUMENT_KEY_TYPE}, span struct<start: int, end: int>, digest long"
)
_CLEANED_TYPE = pa.struct(
    [("kept", pa.string()), ("n_lines", pa.int64()), ("n_removed", pa.int64())]
)


def remove_repeated_chunks(
    docs: DataFrame, horizon: int = 1, digest_bits: int = 63
) -> DataFrame:
    """Remove duplicate chunks from ``text`` and add ``n_lines`` and ``n_removed`` columns.

    The first occurrence, by ``doc_id`` and then position in the document, is always kept. A chunk
    has more than ``horizon`` non-blank lines, and ``2 * horizon + 1`` on average, so isolated
    duplicate lines are not removed. Lowering ``digest_bits`` adds comparisons but does not change
    the result.

    Null texts stay null, and both null and empty texts have zero lines. Long texts are not
    truncated. Null ids sort last, and different texts with the same id are ordered by hash.
    Duplicate rows count as one document and get the same result. Other columns pass through unless
    they share a name with an added column. Empty input produces an empty result.
    """
    if horizon < 1:
        raise ValueError("The horizon must be at least one line.")
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed_df = passthrough.rows.withColumn("key", document_key())
    duplicates_df = _find_duplicate_chunks(
        keyed_df.select("key", "text"), horizon, digest_bits
    )
    cleaned_col = map_column(
        F.struct("text", "spans"),
        _remove_spans,
        "struct<kept: string, n_lines: long, n_removed: long>",
    )
    joined_df = sparse_join(
        keyed_df, _collect_spans_by_document(duplicates_df), ["key"], "left"
    )
    result_df = joined_df.select("*", expand_struct(cleaned_col))
    return passthrough.restore(
        result_df.withColumn("text", F.col("kept")), "n_lines", "n_removed"
    )


def chunk_lines(lines: list[bytes], horizon: int) -> list[tuple[int, int]]:
    """Return each chunk's ``[start, end)`` line range. Blank lines do not affect boundaries.

    A tied minimum also ends a chunk once it has more than ``horizon`` lines. A run of identical
    lines, where all hashes tie, is therefore split into identical chunks regardless of its length.
    """
    non_blank_idx = _filled(lines)
    if len(non_blank_idx) <= horizon:
        return []
    line_hashes = [xxh3_64_intdigest(lines[i]) for i in non_blank_idx]
    rolling_hashes, window_hash = [], 0
    for incoming, outgoing in zip(
        line_hashes, [0] * _ROLLING_WINDOW_LINES + line_hashes
    ):
        window_hash = (
            window_hash * _HASH_BASE + incoming - outgoing * _OLDEST_LINE_WEIGHT
        ) % _HASH_MODULUS
        rolling_hashes.append(window_hash)
    boundaries = [0]
    for i in range(horizon, len(non_blank_idx) - horizon - 1):
        is_local_min = rolling_hashes[i] == min(
            rolling_hashes[i - horizon : i + 1 + horizon]
        )
        if is_local_min and i + 1 - boundaries[-1] > horizon:
            boundaries.append(i + 1)
    return [
        (non_blank_idx[a], non_blank_idx[b - 1] + 1)
        for a, b in pairwise([*boundaries, len(non_blank_idx)])
    ]


def _find_duplicate_chunks(
    texts_df: DataFrame, horizon: int, digest_bits: int
) -> DataFrame:
    """Return the ``key`` and ``span`` of every chunk that is byte-identical to an earlier one."""
    chunks_df = store(
        map_batches(
            texts_df,
            partial(_hash_chunks, horizon=horizon, bits=digest_bits),
            _CHUNK_SCHEMA,
        )
    )
    # Materialize the lookup first. Joining directly on the aggregation would pin the partitioning
    # and prevent skewed tasks from being split.
    duplicate_digests_df = store(
        chunks_df.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidate_spans_df = _collect_spans_by_document(
        lookup_join(chunks_df, duplicate_digests_df, ["digest"], "key")
    )
    candidate_docs_df = sparse_join(texts_df, candidate_spans_df, ["key"])
    extract_bodies = partial(_extract_chunk_bodies, bits=digest_bits)
    bodies_df = store(
        map_batches(candidate_docs_df, extract_bodies, f"{_CHUNK_SCHEMA}, body binary")
    )
    first_occurrence = F.min(F.struct("key", "span")).alias("origin")
    originals_df = store(
        bodies_df.groupBy("digest", F.col("body").alias("original")).agg(
            first_occurrence
        )
    )
    return (
        lookup_join(bodies_df, originals_df, ["digest"], "key")
        .filter("body = original AND struct(key, span) > origin")
        .select("key", "span")
    )


def _collect_spans_by_document(chunks_df: DataFrame) -> DataFrame:
    return store(chunks_df.groupBy("key").agg(F.collect_set("span").alias("spans")))


def _hash_chunks(
    batch: pa.RecordBatch, horizon: int, bits: int
) -> Iterator[pa.RecordBatch]:
    documents = [_split_lines(text) for text in to_utf8_bytes(batch["text"])]
    spans = [chunk_lines(lines, horizon) for lines in documents]
    yield _build_chunk_batch(batch["key"], documents, spans, bits).drop_columns("body")


def _extract_chunk_bodies(batch: pa.RecordBatch, bits: int) -> Iterator[pa.RecordBatch]:
    documents = [_split_lines(text) for text in to_utf8_bytes(batch["text"])]
    yield _build_chunk_batch(
        batch["key"], documents, _to_span_lists(batch["spans"]), bits
    )


def _build_chunk_batch(
    keys: pa.Array,
    documents: list[list[bytes]],
    spans: list[list[tuple[int, int]]],
    bits: int,
) -> pa.RecordBatch:
    """Build a record batch with one row per document span."""
    doc_idx = [i for i, doc_spans in enumerate(spans) for _ in doc_spans]
    flat_spans = [span for doc_spans in spans for span in doc_spans]
    bodies = [
        b"\n".join(documents[i][start:end])
        for i, (start, end) in zip(doc_idx, flat_spans)
    ]
    digests = [xxh3_64_intdigest(body) >> (64 - bits) for body in bodies]
    return pa.record_batch(
        {
            "key": keys.take(pa.array(doc_idx, pa.int64())),
            "span": pa.array(flat_spans, _SPAN_TYPE),
            "digest": pa.array(digests, pa.int64()),
            "body": pa.array(bodies, pa.binary()),
        }
    )


def _remove_spans(docs: pa.StructArray) -> pa.Array:
    results = []
    for text, spans in zip(
        to_utf8_bytes(docs.field("text")), _to_span_lists(docs.field("spans"))
    ):
        lines = _split_lines(text)
        keep_mask = [True] * len(lines)
        for start, end in spans:
            keep_mask[start:end] = [False] * (end - start)
        cleaned_text = b"\n".join(compress(lines, keep_mask)) if spans else text
        results.append((cleaned_text, len(lines), keep_mask.count(False)))
    return pa.array(results, _CLEANED_TYPE)


def _split_lines(text: bytes | None) -> list[bytes]:
    return text.split(b"\n") if text else []


def _filled(lines: list[bytes]) -> list[int]:
    return [i for i, line in enumerate(lines) if line and not line.isspace()]


def _to_span_lists(spans: pa.Array) -> list[list[tuple[int, int]]]:
    return [
        [(span["start"], span["end"]) for span in doc_spans or ()]
        for doc_spans in spans.to_pylist()
    ]
