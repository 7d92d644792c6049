"""Size checks for choosing between a direct plan and a skew-tolerant one.

The checks use Spark's existing file size statistics; only ``has_few_rows`` may trigger a job. A
source of unknown size is treated as large, so the scalable plan is the fallback.
"""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = "spark.cashward.rowsPerTask"
SMALL_INPUT_BYTES = "spark.cashward.smallInputBytes"
LOOKUP_BUCKET_BYTES = "spark.cashward.lookupBucketBytes"
INLINE_NOTE_BYTES = "spark.cashward.inlineNoteBytes"
KEY_FILTER_BYTES = "spark.cashward.keyFilterBytes"

_DEFAULTS = {
    ROWS_PER_TASK: 100_000,
    SMALL_INPUT_BYTES: 8 << 20,
    LOOKUP_BUCKET_BYTES: 64 << 20,
    # A value is limited to 2**31 bytes. Leave headroom for other notes in the same reader batch.
    INLINE_NOTE_BYTES: 2_100_000_000,
    KEY_FILTER_BYTES: 48 << 20,
}

# The size Spark reports for a source with no statistics.
_UNKNOWN_SIZE = 2**63 - 1

# Files are compressed, so they must be smaller than Spark's broadcast threshold by this factor.
_BROADCAST_MARGIN = 4

# A broadcast row uses over 100 bytes of memory, regardless of its size on disk.
_MAX_BROADCAST_ROWS = 1 << 20


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a key may have before it is split across tasks."""
    return get_setting(spark, ROWS_PER_TASK)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return spark._jconf.numShufflePartitions()


def is_small(frame: DataFrame) -> bool:
    """Return whether every source of ``frame`` is small enough to ignore skew."""
    return _all_sources_within_limit(
        frame, get_setting(frame.sparkSession, SMALL_INPUT_BYTES)
    )


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether every source of ``frame`` is well under the session's broadcast threshold.

    Spark's own estimate multiplies sizes at each join, so it rejects even a tiny calendar joined
    to its settings. Use this only for DataFrames that are no larger than their sources.
    """
    threshold = frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    return _all_sources_within_limit(frame, threshold // _BROADCAST_MARGIN)


def has_few_rows(frame: DataFrame) -> bool:
    """Return whether every source of ``frame`` is within the broadcast row limit.

    Use after ``fits_broadcast``. A calendar compresses to about one byte per row, so any source
    that could exceed the limit at that ratio is counted. For Parquet this reads only the footers.
    """
    spark = frame.sparkSession
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return all(
        dataset_cls.ofRows(spark._jsparkSession, source).count() <= _MAX_BROADCAST_ROWS
        for source in _get_leaf_nodes(frame)
        if source.computeStats().sizeInBytes() > _MAX_BROADCAST_ROWS
    )


def is_bucketed(frame: DataFrame) -> bool:
    """Return whether the only source of ``frame`` is a bucketed table."""
    [source, *others] = _get_leaf_nodes(frame)
    if (
        others
        or source.nodeName() != "LogicalRelation"
        or source.catalogTable().isEmpty()
    ):
        return False
    return source.catalogTable().get().bucketSpec().isDefined()


def estimate_source_bytes(frame: DataFrame) -> int | None:
    """Return the total size of the sources of ``frame``, or None if any size is unknown."""
    total_bytes = sum(_get_source_sizes(frame))
    return total_bytes if total_bytes < _UNKNOWN_SIZE else None


def get_setting(spark: SparkSession, key: str) -> int:
    """Return the value of one of this module's config keys, or its default if unset."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def _all_sources_within_limit(frame: DataFrame, max_bytes: int) -> bool:
    return all(size <= max_bytes for size in _get_source_sizes(frame))


def _get_source_sizes(frame: DataFrame) -> Iterator[int]:
    return (source.computeStats().sizeInBytes() for source in _get_leaf_nodes(frame))


def _get_leaf_nodes(frame: DataFrame) -> Iterator[JavaObject]:
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return (leaves.apply(index) for index in range(leaves.size()))
