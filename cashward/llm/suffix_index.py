"""An incremental corpus index made of sharded suffix arrays in geometrically sized levels.

Each new batch gets its own suffix array, which is merge-scanned against every existing level for
long matches. It is then compacted with the levels of similar size. Level sizes therefore grow
geometrically, and both the number of levels and the number of times a suffix is rewritten are
logarithmic (Bentley and Saxe, "Decomposable searching problems I", 1980).

All arrays are sharded by a hash of the suffix's prefix, and each task scans one shard of every
array. Equal prefixes are reported as matches and deduplicated at the first stage that sees them
together, so a passage shared by most of the corpus does not skew its shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashward.llm.arrays import RaggedArray, run_start_mask
from cashward.llm.frames import PassthroughColumns, freeing_shuffles
from cashward.llm.suffix_arrays import (
    LOCATION_DTYPE,
    SuffixSampler,
    hash_prefixes,
    joined,
    merge_suffix_arrays,
    find_matches_between,
    find_matches_within,
)
from cashward.llm.tasks import map_batches, map_numbered_groups
from cashward.plans.frames import create_empty_frame, union_by_name
from cashward.sources.claims import claim_folder
from cashward.sources.run_table import Part, RunTable

DOCUMENT_KEY = ["doc", "text_hash"]

# A task holds the suffixes for this much text at a time, using about one byte per byte of text.
_TEXT_BYTES_PER_SHARD = 16 << 20

# Limit the records per stored binary value so that row batches stay small on read.
_RECORDS_PER_PAGE = 256

# Sentinel ``level`` values for new suffixes and for match locations. Any other value identifies
# the existing level that the row's packed suffixes belong to.
_NEW, _MATCHES = 0, -1
_PACKED_SCHEMA = "shard int, level int, data binary"
_LOCATION_TYPES = {"doc": "long", "text_hash": "long", "start": "int", "end": "int"}


class IndexLevel(NamedTuple):
    """The suffix array covering batches ``first_batch`` through ``part.version``."""

    part: Part
    first_batch: int
    text_bytes: int


def with_document_key(df: DataFrame) -> DataFrame:
    """Add the non-null ``DOCUMENT_KEY`` columns, which distinguish texts that share an id."""
    return df.selectExpr(
        "*", "coalesce(bigint(doc_id), 0) AS doc", "xxhash64(text) AS text_hash"
    )


class SuffixIndex:
    """A suffix index persisted in ``index_dir``, initially empty. Supports one writer at a time.

    Each batch is committed atomically, and later sessions can append more batches.
    """

    def __init__(
        self, spark: SparkSession, index_dir: str, min_bytes: int = 200
    ) -> None:
        self.sampling = SuffixSampler(min_bytes)
        claim_folder(
            spark,
            f"{index_dir}/window",
            min_bytes,
            f"{index_dir} finds repeats of another length.",
        )
        self._table = RunTable(
            spark, f"{index_dir}/batches", options={"compression": "zstd"}
        )
        self.levels: list[IndexLevel] = []
        for part in self._table.parts():
            if not self.levels or part.version < self.levels[0].first_batch:
                self.levels.insert(0, self._level_of(part))

    def add(self, docs: DataFrame, name: str) -> None:
        """Index a batch of ``doc_id`` and ``text`` rows. No-op if ``name`` was already added."""
        if any(part.run_id == name for part in self._table.parts()):
            return
        texts_df = with_document_key(
            PassthroughColumns(docs, "doc_id", "text").rows
        ).select(*DOCUMENT_KEY, "text")
        text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        num_shards = self._shards_for(
            text_bytes + sum(level.text_bytes for level in self.levels)
        )

        retained_levels = self.levels.copy()
        first_batch = self._table.last_version() + 1
        while retained_levels and 2 * retained_levels[-1].text_bytes <= 3 * text_bytes:
            merged_level = retained_levels.pop()
            first_batch = merged_level.first_batch
            text_bytes = text_bytes + merged_level.text_bytes

        build_runs = partial(
            _build_sorted_runs, sampling=self.sampling, shards=num_shards
        )
        packed_df = union_by_name(
            map_batches(texts_df, build_runs, _PACKED_SCHEMA),
            *(self._resharded(level, num_shards) for level in self.levels),
        )
        scan = partial(_scan_shard, entry=self.sampling.entry, first_merged=first_batch)
        scanned_df = map_numbered_groups(
            packed_df, "shard", scan, "is_match boolean, data binary"
        )
        output_exprs = (
            "*",
            f"{first_batch} AS first_batch",
            f"{text_bytes}L AS text_bytes",
        )
        with freeing_shuffles(texts_df.sparkSession):
            self._table.append_once(name, lambda: scanned_df.selectExpr(*output_exprs))
        self.levels = [
            *retained_levels,
            IndexLevel(next(self._table.parts()), first_batch, text_bytes),
        ]

    def matches(self) -> DataFrame:
        """Return the ``[start, end)`` ranges where a repeat may begin, by ``DOCUMENT_KEY``.

        They cover both the earlier and later occurrences of every repeat indexed so far.
        """
        index_df = self._table.read()
        if index_df is None:
            return create_empty_frame(self._table.spark, _LOCATION_TYPES)
        schema = ", ".join(map(" ".join, _LOCATION_TYPES.items()))
        return map_batches(
            index_df.filter("is_match").select("data"), _unpack_locations, schema
        )

    def _level_of(self, part: Part) -> IndexLevel:
        metadata = self._table.read([part]).select("first_batch", "text_bytes").first()
        return IndexLevel(part, *(metadata or (part.version, 0)))

    def _shards_for(self, text_bytes: int) -> int:
        """Return a power-of-two shard count, so stored shards only ever split and stay sorted."""
        num_cores = self._table.spark.sparkContext.defaultParallelism
        return 1 << max(num_cores - 1, text_bytes // _TEXT_BYTES_PER_SHARD).bit_length()

    def _resharded(self, level: IndexLevel, shards: int) -> DataFrame:
        entry_dtype = self.sampling.entry
        level_id = level.part.version

        def split_by_shard(pages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            entries = _unpack_records(pages["data"], entry_dtype)
            yield _packed(entries, hash_prefixes(entries) % shards, level_id)

        pages_df = self._table.read([level.part]).filter("NOT is_match").select("data")
        return map_batches(pages_df, split_by_shard, _PACKED_SCHEMA)


def _build_sorted_runs(
    batch: pa.RecordBatch, sampling: SuffixSampler, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield the batch's suffix array as one sorted run per shard, then the matches within it."""
    texts = RaggedArray.of_bytes(batch["text"])
    doc_keys = [batch[name].to_numpy() for name in DOCUMENT_KEY]
    runs, matches = [np.empty(0, sampling.entry)], []
    for suffixes in sampling.suffixes(texts, *doc_keys):
        run, new_matches = find_matches_within(merge_suffix_arrays([suffixes]))
        runs.append(run)
        matches.append(joined(new_matches))
    suffix_array, new_matches = find_matches_within(merge_suffix_arrays(runs))
    locations = joined(np.concatenate([*matches, new_matches]))
    yield _packed(suffix_array, hash_prefixes(suffix_array) % shards, _NEW)
    yield _packed(
        locations, (locations["doc"] ^ locations["text_hash"]) % shards, _MATCHES
    )


def _scan_shard(shard: pa.Table, entry: np.dtype, first_merged: int) -> pa.Table:
    """Return one shard of the new level, along with all matches involving its new suffixes."""

    def read_records(level_id: int, dtype: np.dtype) -> np.ndarray:
        data = shard["data"].filter(pc.equal(shard["level"], level_id))
        return _unpack_records(data.combine_chunks(), dtype)

    suffix_array, new_matches = find_matches_within(
        merge_suffix_arrays([read_records(_NEW, entry)])
    )
    matches = [read_records(_MATCHES, LOCATION_DTYPE), new_matches]
    levels_to_merge = []
    for level_id in sorted(
        set(pc.unique(shard["level"]).to_pylist()) - {_NEW, _MATCHES}
    ):
        level = merge_suffix_arrays([read_records(level_id, entry)])
        suffix_array, new_matches = find_matches_between(suffix_array, level)
        matches.append(new_matches)
        if level_id >= first_merged:
            levels_to_merge.append(level)
    return pa.concat_tables(
        [
            _pack_pages(merge_suffix_arrays([*levels_to_merge, suffix_array]), False),
            _pack_pages(np.concatenate(matches), True),
        ]
    )


def _unpack_locations(pages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    locations = _unpack_records(pages["data"], LOCATION_DTYPE)
    yield pa.record_batch(
        {name: np.ascontiguousarray(locations[name]) for name in LOCATION_DTYPE.names}
    )


def _packed(records: np.ndarray, shard: np.ndarray, level_id: int) -> pa.RecordBatch:
    """Pack records into one row per shard, preserving their order within each shard."""
    order = np.argsort(shard, kind="stable")
    starts = np.flatnonzero(run_start_mask(shard[order]))
    return pa.record_batch(
        {
            "shard": shard[order[starts]].astype(np.int32),
            "level": np.full(len(starts), level_id, np.int32),
            "data": RaggedArray(
                records.take(order), np.append(starts, len(order))
            ).to_binary(),
        }
    )


def _pack_pages(records: np.ndarray, is_match: bool) -> pa.Table:
    pages = RaggedArray(
        records, np.append(np.arange(0, len(records), _RECORDS_PER_PAGE), len(records))
    )
    return pa.table(
        {"is_match": np.full(len(pages), is_match), "data": pages.to_binary()}
    )


def _unpack_records(data: pa.Array, dtype: np.dtype) -> np.ndarray:
    return RaggedArray.of_bytes(data).values.view(dtype)
