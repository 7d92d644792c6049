"""A keyed Parquet table that a stream updates exactly once per micro-batch."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cashward.functions.expressions import named_columns
from cashward.plans.frames import conform_to_schema, create_empty_frame
from cashward.plans.skipping import cluster_by_range, build_pruning_filter
from cashward.sources.run_table import RunTable, get_latest_records


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a micro-batch, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class UpsertTable:
    """A merge-on-read table: each micro-batch appends its changes and the latest row per key wins.

    Snapshots compact away superseded rows, so listing and read costs do not grow linearly with the
    number of batches. Rows are sorted by key, whose first column must be an integer, and a batch
    reads only the Parquet pages that contain its values for that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: dict[str, str],
        values: dict[str, str],
    ):
        """``key`` and ``values`` map column names to their SQL types."""
        self._table = RunTable(spark, path)
        self._key = list(key)
        self._types = key | values

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to ``keys``."""
        rows = self._table.read()
        if rows is None:
            return create_empty_frame(self._table.spark, self._types)
        if keys is not None:
            prune = build_pruning_filter(keys, self._key[0])
            rows = prune(rows).join(keys, self._key, "left_semi")
        return (self._current(rows) if self._table.last_version() > 1 else rows).drop(
            "version"
        )

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert ``rows``, which must be unique by key. A replayed batch is ignored."""
        self._table.append_batch(
            batch_id,
            lambda: conform_to_schema(rows, self._types).sortWithinPartitions(
                *self._key
            ),
        )
        self._table.snapshot(
            self._table.last_version(),
            lambda df: cluster_by_range(self._current(df), self._key),
        )

    def merge(self, batch_id: int, rows: DataFrame, **aggregates: str) -> None:
        """Merge ``rows`` into the stored rows by key, using one aggregate per value column."""

        def aggregate_and_upsert(df: DataFrame) -> None:
            self.upsert(
                batch_id, df.groupBy(*self._key).agg(*named_columns(**aggregates))
            )

        updates_df = conform_to_schema(rows, self._types)
        if self._table.last_version():
            with cached(updates_df):
                aggregate_and_upsert(updates_df.unionByName(self.read(keys=updates_df)))
        else:
            aggregate_and_upsert(updates_df)

    def _current(self, rows: DataFrame) -> DataFrame:
        return get_latest_records(rows, self._key)
