"""Helpers for running a streaming job continuously or until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cashward.streaming.upserts import cached

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamJob:
    """An unstarted streaming query and its sink. ``result`` reads the output written so far."""

    writer: DataStreamWriter
    checkpoint: str
    result: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query, triggering a micro-batch every ``interval`` until it is stopped."""
        writer = self.writer.trigger(processingTime=interval)
        return writer.start(checkpointLocation=self.checkpoint)

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        writer = self.writer.trigger(availableNow=True)
        writer.start(checkpointLocation=self.checkpoint).awaitTermination()
        return self.result()


def for_each_stateful_batch(
    stream_df: DataFrame, handler: BatchHandler
) -> DataStreamWriter:
    """Attach a ``foreachBatch`` handler to a stateful stream.

    Spark commits a batch's state only as its rows are consumed. A sink skips any batch it wrote
    before a crash, so every batch is fully materialized here, once, regardless of the sink.
    """

    def materialize_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_df.count()
            handler(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(materialize_and_handle)
