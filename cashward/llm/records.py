"""Match small per-word records across a corpus, packing them to avoid Spark's per-row overhead."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cashward.llm.arrays import RaggedArray, run_start_mask
from cashward.llm.tasks import map_batches, map_numbered_groups

_PACKED_SCHEMA = "bucket int, settled boolean, data binary"


class MapOutput(NamedTuple):
    """Map-side output of a batch after matching its records locally.

    ``open`` records still need to be compared with records from other batches that share their
    shuffle key in ``routes``. ``settled`` records are already confirmed matches.
    """

    open: np.ndarray
    routes: np.ndarray
    settled: np.ndarray


class MatchingPipeline(NamedTuple):
    """Map and reduce steps that turn document batches into per-document match results.

    ``meet`` reduces the unresolved records for a set of shuffle keys to matches, which must have a
    ``doc_id`` field. ``report`` receives all matches for a set of documents.
    """

    scatter: Callable[[pa.RecordBatch], MapOutput]
    record: np.dtype
    meet: Callable[[np.ndarray], np.ndarray]
    match: np.dtype
    report: Callable[[np.ndarray], pa.Table]

    def run(self, df: DataFrame, num_buckets: int, schema: str) -> DataFrame:
        """Shuffle by key and then by document, packing records into one row per batch and bucket."""

        def partition_by_document(matches: np.ndarray) -> pa.RecordBatch:
            doc_hashes = (
                matches["doc_id"].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                >> 32
            )
            return _packed(matches, doc_hashes, num_buckets, settled=True)

        def map_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            map_output = self.scatter(batch)
            yield _packed(
                map_output.open, map_output.routes, num_buckets, settled=False
            )
            yield partition_by_document(map_output.settled)

        def match_bucket(bucket: pa.Table) -> pa.Table:
            new_matches = self.meet(_unpack_records(bucket, self.record, settled=False))
            matches = np.concatenate(
                [new_matches, _unpack_records(bucket, self.match, settled=True)]
            )
            return pa.table(partition_by_document(matches))

        def report_bucket(bucket: pa.Table) -> pa.Table:
            return self.report(_unpack_records(bucket, self.match, settled=True))

        matches_df = map_numbered_groups(
            map_batches(df, map_batch, _PACKED_SCHEMA),
            "bucket",
            match_bucket,
            _PACKED_SCHEMA,
        )
        return map_numbered_groups(matches_df, "bucket", report_bucket, schema)


def build_records(record_dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.empty(len(fields[record_dtype.names[0]]), record_dtype)
    for name in record_dtype.names:
        records[name] = fields[name]
    return records


def _packed(
    records: np.ndarray, shuffle_keys: np.ndarray, num_buckets: int, settled: bool
) -> pa.RecordBatch:
    bucket_ids = (shuffle_keys % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int32),
            "settled": np.full(len(starts), settled),
            "data": RaggedArray(
                records.take(order), np.append(starts, len(order))
            ).to_binary(),
        }
    )


def _unpack_records(
    bucket: pa.Table, record_dtype: np.dtype, settled: bool
) -> np.ndarray:
    data = bucket["data"].filter(pc.equal(bucket["settled"], settled))
    return RaggedArray.of_bytes(data.combine_chunks()).values.view(record_dtype)
