"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashward.plans.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame to the cluster's shared storage and clean up its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, compression="zstd")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files, a job's largest files, as each write in this context completes.

    Spark only exposes this as a session config, which is left unchanged if the caller has set it.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


class PassthroughColumns:
    """Wraps an input DataFrame, aliasing columns an operator does not read to avoid collisions.

    If several columns match a name in ``used`` case-insensitively, the first exact match is read,
    falling back to the first case-insensitive match.
    """

    def __init__(self, rows: DataFrame, *used: str) -> None:
        names = rows.columns
        lowercase_names = [name.lower() for name in names]
        used_by_index = {
            (names if name in names else lowercase_names).index(name): name
            for name in used
            if name in lowercase_names
        }
        self._names = {
            used_by_index.get(i, f"_carried{i}"): name for i, name in enumerate(names)
        }
        self.rows = rows.toDF(*self._names)

    def restore(self, result: DataFrame, *added_columns: str) -> DataFrame:
        """Select the remaining input columns under their original names, then ``added_columns``.

        An added column replaces any input column with the same name.
        """
        restored_columns = [
            F.col(alias).alias(name)
            for alias, name in self._names.items()
            if alias in result.columns and name.lower() not in added_columns
        ]
        return result.select(*restored_columns, *added_columns)


def document_key() -> Column:
    """Return a non-null key over ``doc_id`` and ``text`` that sorts by id with nulls last.

    Different texts with the same or a null id get distinct keys, while duplicate rows share one.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, doc_id: long, text_hash: long>"


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns. Unlike ``.*``, filtering on a field does not recompute it."""
    return F.inline(F.array(struct))


def with_offsets(
    rows: DataFrame,
    weight: Column,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``offset``: the cumulative ``weight`` of the preceding rows in the same group.

    Rows are range-partitioned and only per-partition totals are exchanged, so skewed groups are
    safe. Group keys must be low-cardinality and non-null, because one row per partition and group
    is broadcast.
    """
    partitioned = store(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    def exclusive_prefix_sum(
        value: Column, keys: Sequence[str], sort_keys: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    keys = [*group_by, "_range"]
    totals = partitioned.groupBy(*keys).agg(F.sum(weight).alias("_total"))
    base_offsets = totals.select(
        *keys,
        exclusive_prefix_sum(F.col("_total"), group_by, ["_range"]).alias("_base"),
    )
    return (
        partitioned.join(F.broadcast(base_offsets), keys)
        .withColumn(
            "offset", F.col("_base") + exclusive_prefix_sum(weight, keys, order_by)
        )
        .drop("_range", "_base")
    )
