"""Helpers for running Python functions on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashward.plans.scratch import new_scratch_path
from cashward.plans.sizing import get_shuffle_partitions
from cashward.sources.files import resolve_hadoop_path

# Bounds Python worker memory: intermediate arrays are about 20 times the size of their input.
SLICE_BYTES = 6 << 20

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def map_column(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a column as an Arrow UDF. Nested calls share a Python worker."""
    ship_library(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, _slice_batches(batches, slice_bytes))

    return F.arrow_udf(apply, return_type)(column)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over size-bounded record batches of ``df``."""
    ship_library(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, SLICE_BYTES):
            yield from func(batch)

    return df.mapInArrow(apply, schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but pass ``func`` an iterator so it can keep state across batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(_slice_batches(batches, SLICE_BYTES)), schema
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group of ``df``. The caller must bound the group size."""
    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def map_numbered_groups(
    df: DataFrame, group_id_col: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Like ``map_groups``, for large groups with consecutive integer ids.

    Groups are assigned to partitions round-robin, because hash partitioning would give some tasks
    several groups and others none.
    """
    partitioned_df = df.repartitionById(
        get_shuffle_partitions(df.sparkSession), group_id_col
    )
    return map_groups(partitioned_df, [group_id_col], func, schema)


def distribute_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Ship a file to all current and future executors; return its name for ``SparkFiles.get``."""
    path = _write_shared_file(spark, content, suffix)
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def ship_library(spark: SparkSession) -> None:
    """Ship this package to executors so they can import it without installing it."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    spark.sparkContext.addPyFile(_write_shared_file(spark, archive.getvalue(), ".zip"))
    _contexts_with_library.add(spark.sparkContext)


def _write_shared_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    path = f"{new_scratch_path(spark, 'shared')}/{uuid.uuid4().hex}{suffix}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    file_system.deleteOnExit(hadoop_path.getParent())
    return path


def _slice_batches(batches: Iterable[Batch], max_bytes: int) -> Iterator[Batch]:
    """Halve batches until they fit in ``max_bytes``. A single oversized row is yielded as is."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            middle = len(batch) // 2
            yield from _slice_batches([batch[:middle], batch[middle:]], max_bytes)
        elif len(batch):
            yield batch
